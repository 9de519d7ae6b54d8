"""Normalize column names, both in schemas and in headers stored as row values."""

import unicodedata
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

_LOWER_TO_UPPER = r"(?<=\p{Ll})(?=\p{Lu})"
_END_OF_ACRONYM = r"(?<=\p{Lu})(?=\p{Lu}\p{Ll})"
_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def quoted(name: str) -> str:
    """Quote a Spark identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quoted(name))


def snake_case(name: str) -> str:
    """Convert a name to snake_case: 'ZIP.Code' becomes zip_code and 'GPSFix' becomes gps_fix."""
    categories = ["", *map(unicodedata.category, name), ""]
    spaced = ""
    for char, prev_category, category, next_category in zip(
        name, categories, categories[1:], categories[2:]
    ):
        if category == "Lu" and (
            prev_category == "Ll" or (prev_category, next_category) == ("Lu", "Ll")
        ):
            spaced += " "
        spaced += char if category[0] == "L" or category == "Nd" else " "
    return "_".join(spaced.split()).lower()


def _to_ascii(text: str) -> str:
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode()


def clean_name(name: str) -> str:
    """Convert a name to ASCII snake_case, prefixing 'x' if the result is empty or starts with a digit."""
    ascii_name = _to_ascii(snake_case(name))
    return f"x{ascii_name}" if not ascii_name or ascii_name[0].isdigit() else ascii_name


def underscored(name: str) -> str:
    """Replace each space with an underscore."""
    return name.replace(" ", "_")


def upper_without_dots(name: str) -> str:
    """Uppercase a name and remove its dots."""
    return name.upper().replace(".", "")


NAME_STYLES = {
    "snake": snake_case,
    "clean": clean_name,
    "underscore": underscored,
    "upper": upper_without_dots,
}


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique by appending _2, _3 and so on. Comparison is case-insensitive, as in Spark."""
    used_names = {name.lower() for name in taken}
    result = []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        result.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(result[-1].lower())
    return result


def snake_case_of(name: Column, split_acronyms: bool = True) -> Column:
    """Apply ``snake_case`` rules to a string column. If ``split_acronyms`` is false, 'GPSFix' stays one word."""
    boundaries = [_SEPARATORS, _LOWER_TO_UPPER] + (
        [_END_OF_ACRONYM] if split_acronyms else []
    )
    return lower(array_join(array_remove(split(name, "|".join(boundaries)), ""), "_"))


def clean_name_of(name: Column) -> Column:
    """Apply ``clean_name`` rules to a string column."""
    accented = "".join(
        letter
        for letter in map(chr, range(0xC0, 0x1F00))
        if letter.islower() and _to_ascii(letter)
    )
    ascii_name = regexp_replace(
        translate(snake_case_of(name), accented, _to_ascii(accented)), r"\P{ASCII}", ""
    )
    return regexp_replace(ascii_name, r"\A(?=[0-9]|\z)", "x")


def suffix_duplicate_names(names: Column) -> Column:
    """Append _2, _3 and so on to the second and later occurrences of each name in an array."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return concat_ws("_", name, nullif(occurrence, lit(1)))

    return transform(names, add_suffix)


def deduplicate_name_array(names: Column) -> Column:
    """Like ``suffix_duplicate_names``, but skip suffixes that would collide with a name already in the array."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(names, 1, index), lambda other: other == name)
        )
        candidates = transform(
            sequence(lit(2), size(names) + 1),
            lambda suffix: concat_ws("_", name, suffix),
        )
        is_duplicate = array_position(names, name) <= index
        return when(
            is_duplicate, get(array_except(candidates, names), prior_count - 1)
        ).otherwise(name)

    return transform(names, add_suffix)
