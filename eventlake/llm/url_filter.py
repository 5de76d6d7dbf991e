"""Allow or block pages by matching their canonical URLs against glob rules."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract

from eventlake.llm.corpus import ascii_lower, sanitize_text
from eventlake.llm.wildcards import GlobAutomaton, escape_glob
from eventlake.tasks import Batches, map_batches

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A starter blocklist of hosts that rarely serve prose: gambling, adult, drug spam and advertising.
_HOST_BLOCKLIST = (
    "*casino*",
    "*.bet",
    "*-bets.*",
    "*porn*",
    "*.xxx",
    "*.adult-*",
    "*viagra*",
    "*-pills.*",
    "*.spam-*",
    "*.ads.*",
    "*.ads-*",
)


class UrlRule(NamedTuple):
    """A `verdict` for the URLs whose canonical form, `.host/path`, matches a glob.

    The leading dot lets `*.example.com/*` match the domain as well as its subdomains.
    """

    name: str
    verdict: str
    glob: str


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) that match by path prefix, including on subdomains.

    Rules are sorted longest first, with block rules taking precedence on ties.
    """
    rules = [
        UrlRule(
            host + path, verdict, f"*.{escape_glob(host.lower())}{escape_glob(path)}*"
        )
        for verdict, host, path in sites
    ]
    if any("/" not in rule.name for rule in rules):
        raise ValueError("the path of a site rule must start with a slash")
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


def build_blocklist_rules() -> list[UrlRule]:
    """Build block rules for the built-in host blocklist, matching URLs with or without a path."""
    return [
        UrlRule(host, "block", host + path)
        for host in _HOST_BLOCKLIST
        for path in ("", "/*")
    ]


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow"
) -> DataFrame:
    """Return each page's `host`, `path`, first matching `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end and is ASCII-lowercased. The
    path follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`. If no
    rule matches, `rule` is null and the verdict defaults to `otherwise`.

    Returns one row per input row, including duplicates and null ids. Columns other than `page_id`
    and `url` are ignored, and empty input produces empty output. Requires no shuffle. Matching
    costs O(URL length * total rule length / 64) for a URL of any length.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    page_id = col("page_id").cast("long").alias("page_id")
    url_parts = pages.select(
        page_id, ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = url_parts.withColumn("canonical", concat(lit("."), "host", "path"))
    outcomes = pa.record_batch(
        {
            "rule": pa.array([None, *(rule.name for rule in rules)], pa.string()),
            "verdict": [otherwise, *(rule.verdict for rule in rules)],
        }
    )
    classify_batches = partial(
        _judge, GlobAutomaton([rule.glob for rule in rules]), outcomes
    )
    schema = "page_id BIGINT, host STRING, path STRING, rule STRING, verdict STRING"
    return map_batches(urls, classify_batches, schema)


def _judge(
    automaton: GlobAutomaton, outcomes: pa.RecordBatch, batches: Batches
) -> Batches:
    for batch in batches:
        matches = outcomes.take(automaton.first_match(batch["canonical"]) + 1)
        with_rule = batch.drop_columns("canonical").append_column(
            "rule", matches["rule"]
        )
        yield with_rule.append_column("verdict", matches["verdict"])
