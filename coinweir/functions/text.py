"""Column expressions for strings, file paths and arrays."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinweir.functions.json_values import let


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that distinct non-Latin letters stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def signed_amount(text: Column) -> Column:
    """Convert an accounting negative such as ``(1,012.5)`` to ``-1,012.5``; ``(note)`` is left unchanged."""
    return F.regexp_replace(text, r"(?s)\A\((\d.*)\)\z", "-$1")


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its trailing ``.json`` extension."""
    return F.regexp_replace(file_name(path), r"\.json\z", "")


def percent_decode(path: Column) -> Column:
    """Decode percent escapes such as ``%20`` in a path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def join_distinct(items: Column) -> Column:
    """Join an array's distinct non-null elements with commas, in first-seen order; return ``''`` if there are none."""
    return F.concat_ws(",", F.array_distinct(items))


def nullify_duplicates(items: Column) -> Column:
    """Replace all but the first occurrence of each element with null. Only arrays with duplicates incur a sort."""

    def keep_first_occurrences(sorted_entries: Column) -> Column:
        def nullify_if_duplicate(entry: Column, index: Column) -> Column:
            is_duplicate = entry["item"].eqNullSafe(
                F.get(sorted_entries, index - 1)["item"]
            )
            return F.struct(
                entry["place"], F.when(~is_duplicate, entry["item"]).alias("item")
            )

        return F.sort_array(F.transform(sorted_entries, nullify_if_duplicate))["item"]

    indexed_items = F.transform(
        items, lambda item, index: F.struct(item.alias("item"), index.alias("place"))
    )
    has_duplicates = F.array_size(F.array_distinct(items)) < F.array_size(items)
    return F.when(
        has_duplicates, let(F.sort_array(indexed_items), keep_first_occurrences)
    ).otherwise(items)


def list_length(items: Column) -> Column:
    """Return the length of an array, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def count_non_null(items: Column) -> Column:
    """Return the number of non-null elements, or 0 for a null array."""
    return list_length(F.array_compact(items))


def distinct_words(*texts: Column | str) -> Column:
    """Return the distinct lowercased words, in any Unicode script, across ``texts``. Nulls are treated as empty."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )
