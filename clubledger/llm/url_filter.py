"""Allow or block URLs by the longest matching rule, using a trie over host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.llm.tasks import with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Maximum rules per trie. Longer rule lists are split into multiple tries, which are applied sequentially.
MAX_TRIE_RULES = 250_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER_TRANSLATION = (string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains by path prefix. The prefix may end mid-segment."""

    verdict: str
    host: str
    path: str = ""


@dataclass(slots=True)
class _Node:
    """Trie node with children keyed by host label (``subdomains``) and by full path segment (``segments``).

    A rule's last segment is matched as a prefix, so it is stored in ``endings``, keyed by length and then by text.
    """

    subdomains: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[int, dict[str, UrlRule]] = field(default_factory=dict)


class UrlTrie:
    """Trie of URL rules. Lookup time depends on the URL's length, not on the number of rules."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = _Node()
        for rule in rules:
            node, (*segments, last_segment) = self._root, rule.path.split("/")
            for label in reversed(rule.host.split(".")):
                node = node.subdomains.setdefault(label, _Node())
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            rules_by_prefix = node.endings.setdefault(len(last_segment), {})
            rules_by_prefix[last_segment] = max(
                rule, rules_by_prefix.get(last_segment, rule), key=_precedence
            )

    def fitting(self, host: str, path: str) -> Iterator[UrlRule]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.subdomains.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length, rules_by_prefix in node.endings.items():
                    if segment[:length] in rules_by_prefix:
                        yield rules_by_prefix[segment[:length]]
                if (node := node.segments.get(segment)) is None:
                    break


def filter_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict``, overwriting columns with those names.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The rule with the longest combined host and path takes precedence. Ties are broken by the longer host, then by
    block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``. Rows are evaluated
    independently without a shuffle, so skewed hosts and duplicate rows need no special handling.
    """
    lowercase_table = str.maketrans(*_ASCII_LOWER_TRANSLATION)
    rules = [
        UrlRule(verdict, host.translate(lowercase_table), path)
        for verdict, host, path in rules
    ]
    for rule in rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or "/" in rule.host
            or rule.path[:1] not in "/"
        ):
            raise ValueError(f"Not a valid rule: {rule}")

    null_col = F.lit(None).cast("string")
    host = F.translate(_extract_url_part(1), *_ASCII_LOWER_TRANSLATION)
    result = pages.withColumns(
        {
            "host": host,
            "path": _extract_url_part(2),
            "rule": null_col,
            "verdict": null_col,
        }
    )
    for start in range(0, len(rules), MAX_TRIE_RULES):
        result = _apply_trie_rules(
            result, UrlTrie(rules[start : start + MAX_TRIE_RULES])
        )
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _apply_trie_rules(pages: DataFrame, trie: UrlTrie) -> DataFrame:
    """Update each row's ``rule`` and ``verdict`` if the trie has a higher-precedence match."""
    trie_broadcast = pages.sparkSession.sparkContext.broadcast(trie)

    def match_batch(*columns: pa.Array) -> dict:
        matches = [
            _best_matching_rule(trie_broadcast.value, *row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]
        return {
            "rule": [rule and rule.host + rule.path for rule in matches],
            "verdict": [rule and rule.verdict for rule in matches],
        }

    return with_computed_columns(
        pages,
        match_batch,
        "rule string, verdict string",
        "path",
        "host",
        "rule",
        "verdict",
    )


def _best_matching_rule(
    trie: UrlTrie, path: str, host: str, current_rule: str | None, verdict: str | None
) -> UrlRule | None:
    candidates = list(trie.fitting(host, path))
    if current_rule:
        rule_host, slash, rest = current_rule.partition("/")
        candidates.append(UrlRule(verdict, rule_host, slash + rest))
    return max(candidates, key=_precedence, default=None)


def _precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
