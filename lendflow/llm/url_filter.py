"""Allow and block rules for URLs, found by a sorted sweep.

A rule has a ``host``, a ``path`` and an ``action`` ("allow" or "block"). It
fits the URLs of its host and all subdomains whose path starts with the rule's;
of several that fit, the one with the longest host and path together decides,
and of equally long ones that with the longer host. URLs that no rule fits get
the default action.

Method: with its labels reversed, a host is a prefix of all its subdomains, so
a rule covers an interval of the sorted host keys. URLs and rules are merged in
that order, and a stack holds the rules whose interval is open; they are nested.
Each task sorts the URLs of its own rows, so no host gathers in one task. Rules
reach the tasks in blocks of bounded size, and a URL keeps the best rule of all
blocks.

The host is what stands between the first "://" and the next "/", "?" or "#",
with A-Z in lower case; the path goes on from there to "?" or "#". Both are
empty for a null URL or one without "://". A rule without host or path counts
as having an empty one; repeated rules count once, and one that both allows and
blocks allows. Repeated URLs are judged each as a row of its own. Without rules
every URL gets the default action, and an empty table of URLs stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.shared import rebuilt, with_columns

# Rules sent to the tasks at a time.
BLOCK_RULES = 200_000

_FOUND = {"host": "string", "path": "string", "rule": "string", "verdict": "string"}


def host_key(host: str) -> tuple[str, ...]:
    """The host's labels from the last to the first; a parent domain's key is a prefix of it."""
    return tuple(reversed(host.split("."))) if host else ()


def sweep(urls: list[tuple[str, str]], rules: list[tuple[tuple[str, ...], str, str, str]]) -> list[tuple[str, str] | None]:
    """For each (host, path) the (rule, action) that decides; ``rules`` are sorted (host key, path, host, action) rows."""
    found: list[tuple[str, str] | None] = [None] * len(urls)
    active: list[tuple[tuple[str, ...], str, str, str]] = []
    keys = [host_key(host) for host, _ in urls]
    upcoming = 0
    for at in sorted(range(len(urls)), key=keys.__getitem__):
        key, path = keys[at], urls[at][1]
        while upcoming < len(rules) and rules[upcoming][0] <= key:
            rule = rules[upcoming]
            while active and active[-1][0] != rule[0][: len(active[-1][0])]:
                active.pop()
            active.append(rule)
            upcoming += 1
        while active and active[-1][0] != key[: len(active[-1][0])]:
            active.pop()
        fits = [r for r in active if path.startswith(r[1])]
        if fits:
            _, start, host, action = max(fits, key=lambda r: _rank(r[2] + r[1]))
            found[at] = (host + start, action)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the deciding one, or null) and ``verdict``.

    Columns of these names in the input are replaced.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    place = F.regexp_extract(rest, r"^[^/?#]*", 0)
    host = F.translate(place, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    kept = pages.drop(*_FOUND)
    out = kept.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit("")), "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    distinct = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action").where("action IS NOT NULL").groupBy("host", "path").agg(F.min("action").alias("action"))
    blocks = distinct.count() // BLOCK_RULES + 1
    for block in range(blocks):
        chosen = distinct.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == block).collect()
        out = _judged(out, sorted((host_key(r.host), r.path, r.host, r.action) for r in chosen))
    return out


def _judged(pages: DataFrame, rules: list[tuple[tuple[str, ...], str, str, str]]) -> DataFrame:
    schema = with_columns(pages.schema, {"rule": "string", "verdict": "string"})

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, verdicts = batch["rule"].to_pylist(), batch["verdict"].to_pylist()
            found = sweep(list(zip(batch["host"].to_pylist(), batch["path"].to_pylist())), rules)
            for at, new in enumerate(found):
                if new and (before[at] is None or _rank(new[0]) > _rank(before[at])):
                    before[at], verdicts[at] = new
            yield rebuilt(batch, schema, {"rule": pa.array(before, pa.string()), "verdict": pa.array(verdicts, pa.string())})

    return pages.mapInArrow(step, schema)


def _rank(rule: str) -> tuple[int, int]:
    """Longer rules come first, and among equally long ones those with the longer host."""
    return len(rule), len(rule.partition("/")[0])
