"""N-Triples lines to typed triples.

A line is trimmed, comment-only and blank lines are skipped, and every other
line must be ``subject predicate object .`` with an optional trailing
``# comment``.  Lines that fail are kept with a reason so a job can quarantine
them instead of failing or silently losing them.

Parsing is one validity regex per line (possessive quantifiers keep it linear
on literals of many thousand characters) followed by cheap splits; literal
escapes are decoded with built-in string functions only when a backslash is
present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IRI = r'<[^ \t<>"]*>'
BLANK = r'_:[^ \t<>"]+'
LITERAL = r'"(?:[^"\\]++|\\.)*+"'
LANG = r"@[A-Za-z]+(?:-[A-Za-z0-9]+)*"
SUFFIX = rf"(?:{LANG}|\^\^{IRI})?"
OBJECT = rf"(?:{IRI}|{BLANK}|{LITERAL}{SUFFIX})"
SUBJECT = rf"(?:{IRI}|{BLANK})"
TRIPLE_LINE = rf"^{SUBJECT}[ \t]+{IRI}[ \t]+{OBJECT}[ \t]*\.(?:[ \t]*#.*)?\z"

TRIPLE_COLUMNS = ["subject", "predicate", "object", "object_kind", "lang", "datatype"]


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r\n\f]+|[ \t\r\n\f]+\z", "")


def _strip_brackets(name: str) -> Column:
    return F.expr(f"substring({name}, 2, length({name}) - 2)")


def decode_escapes(lexical: Column) -> Column:
    """Decode N-Triples string escapes: \\" \\\\ \\n \\t \\r \\b \\f \\' \\uXXXX \\UXXXXXXXX.

    Runs of \\u escapes are decoded together as UTF-16 so surrogate pairs join up.
    """
    pieces = F.regexp_extract_all(
        lexical, F.lit(r"((?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+|\\)"), 1
    )
    simple = {"n": "\n", "t": "\t", "r": "\r", '"': '"', "\\": "\\", "b": "\b", "f": "\f", "'": "'"}
    escapes = F.create_map(*[x for k, v in simple.items() for x in (F.lit("\\" + k), F.lit(v))])

    def one(p: Column) -> Column:
        return (
            F.when(p.startswith("\\u"), F.decode(F.unhex(F.regexp_replace(p, r"\\u", "")), "utf-16be"))
            .when(p.startswith("\\U"), F.decode(F.unhex(F.substring(p, 3, 8)), "utf-32"))
            .otherwise(F.coalesce(F.try_element_at(escapes, p), p))
        )

    decoded = F.array_join(F.transform(pieces, one), "")
    return F.when(F.instr(lexical, "\\") > 0, decoded).otherwise(lexical)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify and parse every line; keeps all input columns.

    Adds ``status`` ('valid', 'skipped', 'malformed'), ``reason`` (null unless
    malformed) and the triple columns subject, predicate, object, object_kind,
    lang, datatype (meaningful only where status is 'valid'; use
    ``valid_triples`` to select them).
    """
    t = _trim_ws(F.col(line_col))
    df = lines.withColumn("_t", t)
    skipped = (F.col("_t") == "") | F.col("_t").startswith("#")
    valid = F.col("_t").rlike(TRIPLE_LINE)
    df = df.withColumn(
        "status", F.when(skipped, "skipped").when(valid, "valid").otherwise("malformed")
    )
    # Terms are split without re-checking validity so that each parsed column
    # stays a small expression when the optimizer inlines it into filters;
    # the triple columns are only meaningful on rows with status 'valid'.
    parts = F.split(F.col("_t"), "[ \t]+", 3)
    df = df.withColumn("_s", F.get(parts, 0)).withColumn("_p", F.get(parts, 1)).withColumn("_rest", F.get(parts, 2))
    rest = F.col("_rest")
    lit_raw = F.regexp_extract(rest, r'^"((?:[^"\\]++|\\.)*+)"', 1)
    df = df.withColumn(
        "object_kind",
        F.when(rest.startswith("<"), "iri").when(rest.startswith("_:"), "blank").when(rest.startswith('"'), "literal"),
    ).withColumn("_lex", F.when(F.col("object_kind") == "literal", lit_raw))
    tail = F.expr("substring(_rest, length(_lex) + 3)")
    df = df.withColumn("_tail", F.when(F.col("object_kind") == "literal", tail))
    df = (
        df.withColumn("subject", F.when(F.col("_s").startswith("<"), _strip_brackets("_s")).otherwise(F.col("_s")))
        .withColumn("predicate", _strip_brackets("_p"))
        .withColumn(
            "object",
            F.when(F.col("object_kind") == "iri", F.regexp_extract(rest, r"^<([^>]*)>", 1))
            .when(F.col("object_kind") == "blank", F.regexp_extract(rest, r"^(_:[^ \t<>\"]+?)[ \t]*\.(?:[ \t]*#.*)?\z", 1))
            .when(F.col("object_kind") == "literal", decode_escapes(F.col("_lex"))),
        )
        .withColumn("lang", F.when(F.col("_tail").startswith("@"), F.regexp_extract(F.col("_tail"), r"^@([A-Za-z0-9-]+)", 1)))
        .withColumn(
            "datatype", F.when(F.col("_tail").startswith("^^"), F.regexp_extract(F.col("_tail"), r"^\^\^<([^>]*)>", 1))
        )
    )
    reason = (
        F.when(F.col("status") != "malformed", F.lit(None).cast("string"))
        .when(~F.col("_t").rlike(r"[ \t]\.(?:[ \t]*#.*)?\z"), "missing final dot or truncated")
        .when(F.col("_t").rlike(r'^(?:[^ \t"]+[ \t]+){2}"(?:[^"\\]++|\\.)*+\z') | F.col("_t").rlike(r'^(?:[^ \t"]+[ \t]+){2}"(?:[^"\\]++|\\.)*+[ \t]*\.(?:[ \t]*#.*)?\z'), "unclosed literal")
        .when(~F.col("_t").rlike(rf"^{SUBJECT}[ \t]+{IRI}[ \t]+"), "invalid subject or predicate IRI")
        .otherwise("invalid object or term structure")
    )
    df = df.withColumn("reason", reason)
    # The parsed terms leave through a one-element inline(): filters on them
    # then run on the computed values instead of being rewritten by the
    # optimizer into copies of the parsing expressions.
    out = ["status", "reason", *TRIPLE_COLUMNS]
    keep = [c for c in lines.columns if c not in out]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in out]))))


def valid_triples(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid rows only: ``keep`` columns (default line_id) plus the six triple columns."""
    keep = ["line_id"] if keep is None else keep
    return parsed.filter(F.col("status") == "valid").select(*keep, *TRIPLE_COLUMNS)


def quarantine(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Malformed rows with their reason."""
    keep = ["line_id", "source"] if keep is None else keep
    return parsed.filter(F.col("status") == "malformed").select(*keep, "line", "reason")


def read_ntriples(spark, path: str, fmt: str = "text") -> DataFrame:
    """Read N-Triples files as lines (``fmt='text'``) and parse them.

    For text files the line number within the load is not known, so
    ``line_id`` is a unique id per line and ``source`` the file name.
    """
    if fmt == "text":
        lines = (
            spark.read.text(path)
            .withColumnRenamed("value", "line")
            .withColumn("source", F.element_at(F.split(F.input_file_name(), "/"), -1))
            .withColumn("line_id", F.monotonically_increasing_id())
        )
    else:
        lines = spark.read.format(fmt).load(path)
    return parse_lines(lines)
