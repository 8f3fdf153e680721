"""URL verdicts by pattern rules, looked up by each rule's rarest literal token.

A pattern is literal text with ``*`` for any run of characters.  ``||`` at its
start ties it to the host or any parent domain of it, and ``^`` stands for a
separator (any character but a letter, digit, ``.``, ``-``, ``%`` or ``_``) or
the URL's end.  A rule is indexed by the one of its whole tokens (runs of
letters and digits) that the fewest URLs hold; only rules that share a token
with a URL run their regular expression on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.words import in_slices

TOKEN = re.compile("[a-z0-9]+")
SCHEME = "(?:(?!://).)*://"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Tokens of hosts and paths that mark pages unfit for training text.
UNWANTED = ("||*porn*^", "||*casino*^", "||*xxx*^", "*/porn/*", "*/casino/*", "*/escort/*", "*/viagra/*", "*/torrent/*",
            "||doubleclick.net^", "*/adserver/*")


@dataclass(frozen=True)
class Rule:
    """``name`` is reported, ``verdict`` applies, the highest ``rank`` wins among rules that match."""

    name: str | None
    pattern: re.Pattern
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def pattern_rule(pattern: str, verdict: str = "block", rank: int = -1, name: str | None = None) -> Rule:
    """A rule from a pattern; case doesn't matter in it."""
    text = pattern.translate(UPPER)
    body = text.removeprefix("||")
    expression = re.escape(body).replace(r"\*", ".*").replace(r"\^", r"(?:[^a-z0-9.\-%_]|$)")
    start = SCHEME + r"(?:[^/?#]*\.)?" if text.startswith("||") else ".*?"
    tokens = [m[0] for m in TOKEN.finditer(body)
              if (body[m.start() - 1] != "*" if m.start() else text != body) and body[m.end():m.end() + 1] not in ("", "*")]
    return Rule(name, re.compile(start + expression, re.A | re.I | re.S), tuple(tokens), verdict, rank)


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and for paths that start with ``path``; the longest rule wins."""
    host = host.translate(UPPER)
    expression = SCHEME + r"(?:[^/?#]*\.)?(?ai:" + re.escape(host) + ")" + re.escape(path)
    inner = [m[0] for m in TOKEN.finditer(path.translate(UPPER)) if m.end() < len(path)]
    return Rule(host + path, re.compile(expression, re.S), (*TOKEN.findall(host), *inner), verdict, len(host + path))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case, and the path goes on up to ``?``, ``#`` or the end.  A URL
    that is null or lacks ``://`` has neither, and no rule fits it.  ``rule`` is null
    where no named rule decides.  Equal ranks are settled by the order of ``rules``.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    value = F.col(url).cast("string")
    lowered = F.translate(value, "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123))))
    held = F.array_intersect(F.regexp_extract_all(lowered, F.lit("([a-z0-9]+)")), F.array(*map(F.lit, wanted)))
    seen = {r[0]: r[1] for r in pages.select(F.explode(held).alias("token")).groupBy("token").count().collect()}
    index: dict[str, list[tuple[int, Rule]]] = defaultdict(list)  # no larger than the rules
    always = []
    for at, rule in enumerate(rules):
        (index[min(rule.tokens, key=lambda t: (seen.get(t, 0), t))] if rule.tokens else always).append((-at, rule))

    def judge(batches):
        for batch in in_slices(batches, 10_000):
            rows = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                _, mark, rest = (text or "").partition("://")
                host = re.split("[/?#]", rest, maxsplit=1)[0]
                path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
                fit = []
                if mark:
                    near = {t for t in TOKEN.findall(text.translate(UPPER)) if t in index}
                    fit = [(r.rank, at, r) for rs in (always, *map(index.get, near)) for at, r in rs if r.pattern.match(text)]
                best = max(fit, key=lambda x: x[:2], default=(0, 0, None))[2]
                rows.append((host.translate(UPPER), path, best and best.name, best.verdict if best else default))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x, pa.string()) for x in zip(*rows))],
                names=[*batch.schema.names[:-1], "host", "path", "rule", "verdict"])

    kept = pages.drop("host", "path", "rule", "verdict")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] +
                       [f"{c} string" for c in ("host", "path", "rule", "verdict")])
    return kept.withColumn("_url", value).mapInArrow(judge, schema)
