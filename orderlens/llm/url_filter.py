"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast
from orderlens.operators.salting import unique_column_name

ALLOW, BLOCK = "allow", "block"
# Every Python worker holds a copy of the trie, at about half a kilobyte per rule.
MAX_RULES = 1_000_000
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Key of the path subtree under a host node. Host labels cannot contain this character.
PATH_ROOT_KEY = "/"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or PATH_ROOT_KEY in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {self}")

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a rule from a line such as ``block example.com/ads/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def pattern(self) -> str:
        return self.host.translate(LOWERCASE_TABLE) + self.path


class RuleTrie:
    """Finds the longest matching rule for a URL. Lookup time depends on the URL, not on the number of rules.

    Each node is a pair of dictionaries: its children, keyed by host label or path segment, and the rules that
    terminate at the node, keyed by the length and then the text of their final path segment prefix.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = ({}, {})
        for rule in rules:
            *segments, prefix = rule.path.split("/")
            children, terminal_rules = self._root
            for key in [
                *reversed(rule.host.translate(LOWERCASE_TABLE).split(".")),
                PATH_ROOT_KEY,
                *segments,
            ]:
                children, terminal_rules = children.setdefault(key, ({}, {}))
            by_prefix = terminal_rules.setdefault(len(prefix), {})
            by_prefix[prefix] = max(
                by_prefix.get(prefix, rule), rule, key=_rule_precedence
            )

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        return max(
            self._matches(host, path.split("/")), key=_rule_precedence, default=None
        )

    def _matches(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        for children, _ in _walk_trie(self._root, reversed(host.split("."))):
            if PATH_ROOT_KEY in children:
                for (_, terminal_rules), segment in zip(
                    _walk_trie(children[PATH_ROOT_KEY], segments), segments
                ):
                    yield from filter(
                        None,
                        (
                            by_prefix.get(segment[:length])
                            for length, by_prefix in terminal_rules.items()
                        ),
                    )


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Annotate rows with the ``host`` and ``path`` of their ``url``, the matched ``rule`` and the ``verdict``.

    The host is everything between ``://`` and the path, with A-Z lowercased; the query and fragment are ignored. The
    matching rule with the longest host plus path applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose host and path are
    empty. Rows are classified independently without a shuffle, so other nulls and duplicate rows have no effect.
    URLs may be of any length. Result columns overwrite input columns of the same name, other columns pass through,
    and empty input returns no rows.
    """
    match_col = unique_column_name(pages, "match")
    result_columns = {
        "host": _url_host(),
        "path": _path(),
        "rule": F.col(match_col)["rule"],
        "verdict": F.col(match_col)["verdict"],
    }
    return (
        pages.withColumn(match_col, _match_url_rule(pages, rules, default))
        .withColumns(result_columns)
        .drop(match_col)
    )


def drop_blocked_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return pages.filter(_match_url_rule(pages, rules, default)["verdict"] == ALLOW)


def _match_url_rule(pages: DataFrame, rules: Iterable[UrlRule], default: str) -> Column:
    rules = list(islice(rules, MAX_RULES + 1))
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules are too many to broadcast")
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default}")
    trie_bc = broadcast(pages.sparkSession, RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matched_rules = map(
            trie_bc.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        verdicts = [
            (rule.pattern, rule.verdict) if rule else (None, default)
            for rule in matched_rules
        ]
        return pa.array(
            verdicts, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return match(_url_host(), _path())


def _walk_trie(
    node: tuple[dict, dict], keys: Iterable[str]
) -> Iterator[tuple[dict, dict]]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node[0].get(key)) is None:
            return
        yield node


def _rule_precedence(rule: UrlRule) -> tuple[int, bool, int]:
    return len(rule.pattern), rule.verdict == BLOCK, len(rule.host)


def _url_host() -> Column:
    return F.translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def _path() -> Column:
    return _url_part(2)


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url"), F.lit("")), HOST_AND_PATH_PATTERN, group
    )
