"""String helpers for file paths, dataset names and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    substring_index,
    url_decode,
)

from panelworks.functions.sql import literal

DATASET_PREFIX = "local"

# Literal replacements, applied in order, that map the publisher's Korean headers to column names.
HEADER_RULES = (
    ("남자", "xpop_m_"),
    ("여자", "xpop_f_"),
    ("세부터", "to"),
    ("세생활인구수", ""),
    ("세이상생활인구수", "over"),
    ("기준일ID", "date"),
    ('"', ""),
    ("?", ""),
    ("시간대구분", "hour"),
    ("행정동코드", "adm_id"),
    ("집계구코드", "census_id"),
    ("총생활인구수", "xpop_total"),
)


def translate_header(text: str) -> str:
    """Build SQL that applies ``HEADER_RULES`` to the SQL expression ``text``."""
    for old, new in HEADER_RULES:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def first_digits(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as a string, or null if there is none."""
    return regexp_substr(text, lit("[0-9]+"))


def dataset_name(month: Column | str, prefix: str = DATASET_PREFIX) -> Column:
    """Build the monthly dataset name from a ``yyyyMM`` month or a ``yyyyMMdd`` date."""
    return concat(lit(f"{prefix}-"), substring(month, 1, 6))


def dataset_month(
    name: Column | str, suffix: str = "", prefix: str = DATASET_PREFIX
) -> Column:
    """Extract the month from a ``<prefix>-yyyyMM<suffix>`` dataset name, or an empty string if it does not match."""
    return regexp_extract(
        name, rf"\A{re.escape(prefix)}-([0-9]{{6}}){re.escape(suffix)}\z", 1
    )


def file_stem(path: Column | str) -> Column:
    """Return the file name without its directory or ``.csv`` extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.csv\z", "")


def file_folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def decode_uri_path(uri: Column | str) -> Column:
    """Percent-decode a file URI. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
