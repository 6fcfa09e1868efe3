"""Column expressions for group and metric labels."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, upper

# Unicode whitespace plus the four ASCII separators, matching Python's str.strip.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_label(label: Column | str) -> Column:
    """Strip surrounding whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(label, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_name(name: Column | str) -> Column:
    """Strip accents, convert to uppercase and remove everything except A-Z and digits."""
    return regexp_replace(
        upper(translate(name, *_build_accent_mapping())), "[^A-Z0-9]", ""
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return precomposed Latin letters and their base letters, since Spark has no NFD function."""
    base_letters = {}
    for letter in map(chr, range(0xC0, 0x2200)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and re.fullmatch("[A-Z]", base.upper()):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
