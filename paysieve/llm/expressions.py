"""Spark SQL expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def host_name(source: Column | str) -> Column:
    """Extract the host from a URL or bare name, lowercased and without a leading `www.`. Return null if there is none."""
    url_host = F.regexp_extract(
        source, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    host = F.lower(F.coalesce(F.nullif(url_host, F.lit("")), F.trim(source)))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))
