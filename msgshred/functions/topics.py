"""Topic filters with MQTT wildcards, compiled to a plain Spark predicate.

Levels are the parts between '/' characters; empty levels count. '+' matches
exactly one level, '#' (last level only) matches the parent level and any
number of levels below it, and any other level matches only identical text.
The filter is known when the plan is built, so it becomes a fixed predicate on
``split(topic, '/')`` that code generation compiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_filter(topic: Column, pattern: str) -> Column:
    """True for topics matching the MQTT topic filter ``pattern``."""
    levels = pattern.split("/")
    if "#" in levels[:-1] or any("#" in lv and lv != "#" for lv in levels):
        raise ValueError(f"'#' may only be a whole last level: {pattern!r}")
    if any("+" in lv and lv != "+" for lv in levels):
        raise ValueError(f"'+' must be a whole level: {pattern!r}")
    parts = F.split(topic, "/", -1)
    multi = levels[-1] == "#"
    fixed = levels[:-1] if multi else levels
    if multi:
        # a/# matches a itself, so only the levels before '#' must exist.
        cond = F.size(parts) >= F.lit(len(fixed))
    else:
        cond = F.size(parts) == F.lit(len(fixed))
    for i, level in enumerate(fixed):
        if level != "+":
            cond = cond & (F.try_element_at(parts, F.lit(i + 1)) == F.lit(level))
    return topic.isNotNull() & _scan_predicate(topic, levels) & cond


def _scan_predicate(topic: Column, levels: list[str]) -> Column:
    """A predicate implied by the filter that Parquet can evaluate: equality or a literal prefix.

    It adds nothing to the result; it lets the scan skip row groups whose topics
    cannot match.
    """
    if "+" not in levels and "#" not in levels:
        return topic == F.lit("/".join(levels))
    literal = []
    for level in levels:
        if level in ("+", "#"):
            break
        literal.append(level)
    if not literal:
        return F.lit(True)
    prefix = "/".join(literal)
    if levels[len(literal)] == "#":
        return (topic == F.lit(prefix)) | topic.startswith(prefix + "/")
    return topic.startswith(prefix + "/")
