"""Array operations that run within a row, avoiding an explode and the shuffle needed to regroup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once


def deduplicate_by_key(items: Column, key: str) -> Column:
    """Deduplicate the structs in `items` by the non-null field `key`, keeping first occurrences in order.

    Duplicates are found by sorting, so that one very large array cannot stall a task.
    """

    def find_first_indices(sorted_entries: Column) -> Column:
        first_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~F.equal_null(
                entry["key"], F.get(sorted_entries, i - 1)["key"]
            ),
        )
        return F.sort_array(first_entries["place"])

    def deduplicate(array: Column) -> Column:
        indexed_keys = F.transform(
            array[key], lambda value, i: F.struct(value.alias("key"), i.alias("place"))
        )
        deduped = F.transform(
            evaluate_once(F.sort_array(indexed_keys), find_first_indices),
            lambda i: array[i],
        )
        return F.when(
            F.size(F.array_distinct(array[key])) < F.size(array), deduped
        ).otherwise(array)

    return evaluate_once(items, deduplicate)
