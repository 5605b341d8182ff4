"""Secrets in texts, scanned once per content and rule set, with DataFrame functions only.

Every text is addressed by its SHA-256 digest. The ledger records which digests
were scanned with which version of the rules and what was found. A run scans one
text of each digest that the ledger lacks, and joins the findings back to every
document that has, or ever had, that content.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, place: int, kind: string, end: int>>"

#: A private key runs to its END line, unless another block begins before. Where that line is missing, it runs over
#: headers and base64: long pieces, short ones that fill a line, and one last piece. Possessive loops keep Java's stack flat.
KEY_TO_END = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_BREAK = r"""(?:[\x20\t\r\n\\"'>#*|,]|-(?!-))"""
KEY_HEADERS = rf"(?:{KEY_BREAK}*+[A-Za-z][A-Za-z0-9-]*+:\x20(?:[^\r\n\\]|\\(?![rn]))*+)*+"
KEY_LINES = rf"""(?:{KEY_BREAK}*+(?:[A-Za-z0-9+/=]{{24,}}+|[A-Za-z0-9+/=]++(?![\x20\t]*+[^\x20\t\r\n"'\\])))*+(?:{KEY_BREAK}++[A-Za-z0-9+/=]++)?"""


@dataclass(frozen=True)
class Rule:
    """A pattern, the least length of one of its groups, and strings of which a text must hold one for the pattern to match."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        1,
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20, 0, ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    # Published token formats, and blocks that hold a private key.
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:{KEY_TO_END}|{KEY_HEADERS}{KEY_LINES})", 30, 0, ("-----begin ",)),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40, 0, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20, 0, ("xox",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40, 0, ("eyj",)),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def digest(text: Column) -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(text: Column, place: int, rule: Rule) -> Column:
    """The rule's matches as spans in code points, end exclusive: the text between matches gives their places."""
    between, whole = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    sizes = F.zip_with(F.zip_with(F.slice(between, 1, F.size(whole)), whole, lambda b, w: F.struct(F.length(b).alias("gap"), F.length(w).alias("size"))), tested,
                       lambda p, t: F.struct(p.gap.alias("gap"), p.size.alias("size"), (F.length(t) >= rule.least).alias("holds")))
    found = F.aggregate(
        sizes,
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, m: F.struct(
            (a.at + m.gap + m.size).alias("at"),
            F.when(m.holds, F.concat(a.spans, F.array(F.struct((a.at + m.gap).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), (a.at + m.gap + m.size).alias("end"))))).otherwise(a.spans).alias("spans"),
        ),
        lambda a: a.spans,
    )
    likely = text.rlike(rule.pattern)
    if rule.hints:
        hinted = F.lit(False)
        for hint in rule.hints:
            hinted = hinted | F.lower(text).contains(hint)
        likely = hinted & likely
    return F.when(likely, found).otherwise(F.array().cast(SPANS))


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``digest``, ``version`` and ``spans`` (start, place of the rule, kind, end; in that order) of every row's ``text``."""
    spans = F.array_sort(F.flatten(F.array(*(_spans(F.col("text"), k, r) for k, r in enumerate(rules)))))
    return texts.select("digest", F.lit(rules_version(rules)).alias("version"), spans.alias("spans"))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """New ledger rows for contents that ``ledger`` doesn't hold with this version of the rules.

    One document of each new digest is scanned, so copies cost a digest only. Ids
    must be unique. Append the result to the ledger's table.
    """
    addressed = docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
    new = addressed.groupBy("digest").agg(F.min("id").alias("id"))
    if ledger is not None:
        new = new.join(ledger.where(F.col("version") == rules_version(rules)).select("digest"), "digest", "left_anti")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return scan(texts.join(new.hint("shuffle_hash"), "id"), rules)


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of every document, from the ledger; no spans where it has none."""
    known = ledger.where((F.col("version") == rules_version(rules)) & (F.size("spans") > 0)).select("digest", "spans").dropDuplicates(["digest"])
    addressed = docs.select(F.col(id_col), digest(F.col(text_col)).alias("digest"))
    return addressed.join(known, "digest", "left").select(id_col, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or chain of overlapping spans, replaced by ``mark``."""
    whole = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            F.when(s.start >= a.upto, F.concat(a.done, text.substr(a.upto + 1, s.start - a.upto), F.lit(mark))).otherwise(a.done).alias("done"),
            F.greatest(a.upto, s.end).alias("upto"),
        ),
        lambda a: F.concat(a.done, text.substr(a.upto + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)
