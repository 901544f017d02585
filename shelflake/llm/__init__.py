"""Operators that prepare a text corpus for training a language model.

They clean the corpus (`quality`, `near_duplicates`, `suffix_dedup`, `decontamination`), tokenize it
(`token_counts`, `token_store`, `packing`), and format, shuffle and archive it (`chat`, `sharding`, `warc`).
`jobs` applies each of them to the tables in a source folder. The rest of the library does not depend on this
package.
"""
