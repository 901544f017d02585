"""Text metrics used by the quality rules. Each metric is a column expression over the text and its words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once

_WHITESPACE = r"\x20\x09-\x0D"
_PHRASE_WORDS = 5
# English personal insults.
_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass jerk loser moron pathetic scum "
    "scumbag stupid trash worthless"
).split()


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0)


def _match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_consecutive_duplicates(values: Column) -> Column:
    return F.size(F.filter(values, lambda value, i: value == F.get(values, i - 1)))


def _count_repeated_phrase_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    phrases = F.transform(
        starts,
        lambda i: F.concat_ws(
            " ", *(F.get(words, i + k) for k in range(_PHRASE_WORDS))
        ),
    )
    # Most texts have no repeated phrases, so run a hash-based duplicate check first to avoid the sort.
    n_covered = evaluate_once(
        phrases,
        lambda ngrams: F.when(
            _count_duplicates(ngrams) > 0,
            evaluate_once(_duplicate_positions(ngrams), _count_covered_words),
        ),
    )
    return F.coalesce(F.when(F.size(words) > _PHRASE_WORDS, n_covered), F.lit(0))


def _duplicate_positions(values: Column) -> Column:
    """Return the indices of all values that occur more than once in the array, in ascending order."""

    def find_duplicate_indices(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                F.get(sorted_entries, i - 1)["value"],
                F.get(sorted_entries, i + 1)["value"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    entries = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )
    return evaluate_once(F.sort_array(entries), find_duplicate_indices)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the phrases at the sorted indices `starts`, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_PHRASE_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    # Total length of all words, in code points.
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)).cast("long"),
    # Words covered by a repeated 5-gram, including its first occurrence.
    "n_repeat_words": lambda text, words: _count_repeated_phrase_words(words).cast(
        "long"
    ),
    # Words identical to the previous word.
    "n_echo_words": lambda text, words: _count_consecutive_duplicates(words).cast(
        "long"
    ),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)).cast("long"),
    "n_dup_lines": lambda text, words: evaluate_once(
        _non_blank_lines(text), _count_duplicates
    ).cast("long"),
    "n_symbols": _match_counter("[#*$%&|<>]"),
    "n_non_letters": _match_counter(rf"[^\p{{L}}\p{{M}}{_WHITESPACE}]"),
    "n_capitals": _match_counter(r"\p{Lu}"),
    "n_insults": _match_counter(
        rf"(?i)(?:^|\P{{L}})((?:{'|'.join(_INSULTS)})s?)(?!\p{{L}})"
    ),
}
