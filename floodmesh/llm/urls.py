"""Allow and block rules for URLs, found by their rarest literal token.

A rule is a regular expression over ``host/path``. Of the literal tokens that a
URL must contain to match it, the one that fewest URLs hold is its key in an
index. The tokens of a URL fetch the rules filed under them, and only those run
their expression. The matching rule with the longest name decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import ascii_lower

TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    name: str
    verdict: str
    pattern: str  # matched from the start of host and path
    tokens: tuple[str, ...]  # each is a whole token of every URL that matches


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    whole = TOKEN.findall(host) + TOKEN.findall(path)[: None if path.endswith("/") else -1]
    return Rule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(whole))


def url_parts(url) -> tuple:
    """(host in small letters, path) of a URL column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url"))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Verdict on the ``url`` of each row of ``pages``.

    Result: page_id, host, path, rule (name of the rule that decided, null if
    none did), verdict. A null URL, or one without ``://``,
    has an empty host and path and gets ``otherwise``. Repeated rows stay. Of
    equally long matching rules the first in the list decides. The list of
    rules is an argument, so the index has the size of that list, not of the data.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.expr(r"array_distinct(regexp_extract_all(concat(host, path), '([A-Za-z0-9]+)', 1))")
    held = rows.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    urls_with = {r["token"]: r["count"] for r in held.collect()} if wanted else {}
    index = defaultdict(list)
    for i, rule in enumerate(rules):
        rarest = min(rule.tokens, key=lambda t: (urls_with.get(t, 0), t)) if rule.tokens else None
        index[rarest].append((-len(rule.name), i, re.compile(rule.pattern, re.DOTALL)))
    filed = dict(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for url in batch["host"] + batch["path"]:
                found = [r for t in {None, *TOKEN.findall(url)} for r in filed.get(t, ())]
                chosen.append(next((i for _, i, pattern in sorted(found, key=lambda r: r[:2]) if pattern.match(url)), None))
            yield batch.assign(
                rule=[rules[i].name if i is not None else None for i in chosen],
                verdict=[rules[i].verdict if i is not None else otherwise for i in chosen],
            )

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, host string, path string, rule string, verdict string")
