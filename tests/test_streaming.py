"""Stream ingest, replay safety and profile upserts on small line files built here."""

from __future__ import annotations

import datetime as dt
from profilelink.operators.profiles import profiles_from_facts
from profilelink.session import scratch_path
from profilelink.streaming import commits

T0 = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up N-Triples lines for the test, spread over three days, with a repeat, a late line and broken lines.
LINES = [
    (0, "a.nt", '<http://x.org/A> <http://x.org/name> "Ann" .', T0),
    (1, "a.nt", '<http://x.org/A> <http://x.org/knows> <http://x.org/B> .', T0),
    (2, "a.nt", "# comment", T0),
    (3, "b.nt", '<http://x.org/B> <http://x.org/name> "Bob" .', T0 + dt.timedelta(days=1)),
    (4, "b.nt", '<http://x.org/A> <http://x.org/name> "Ann" .', T0 + dt.timedelta(days=1)),
    (5, "b.nt", '<http://x.org/B> <http://x.org/p> "unclosed .', T0 + dt.timedelta(days=1)),
    (6, "c.nt", '<http://x.org/C> <http://x.org/name> "Cy"@en .', T0 + dt.timedelta(days=2)),
    (7, "c.nt", '<http://x.org/A> <http://x.org/birthDate> "1990-01-01" .', T0 - dt.timedelta(days=3)),
]


def test_replayed_batch_counts_once(spark):
    root = scratch_path(spark, "commit-test")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    commits.write_batch(df, root, "out", "0")
    commits.write_batch(df, root, "out", "0")
    commits.write_batch(df, root, "out", "1")
    assert commits.read_output(spark, root, "out", "x int").count() == 4


def _kg_line(i, s, p, o, day):
    return (i, "kg.nt", f"<http://x.org/{s}> <http://x.org/{p}> {o} .", T0 + dt.timedelta(days=day))


# Made-up lines over three days: B's predicates change on the last day, so its
# earlier link to A must be dropped and a new one found.
LINK_LINES = [
    _kg_line(0, "A", "name", '"a"', 0), _kg_line(1, "A", "knows", "<http://x.org/B>", 0),
    _kg_line(2, "B", "name", '"b"', 0), _kg_line(3, "B", "knows", "<http://x.org/A>", 0),
    _kg_line(4, "C", "name", '"c"', 1), _kg_line(5, "C", "knows", "<http://x.org/A>", 1),
    _kg_line(6, "D", "birthDate", '"1990"', 1), _kg_line(7, "D", "height", '"2"', 1),
    _kg_line(8, "B", "email", '"e"', 2), _kg_line(9, "B", "telephone", '"1"', 2),
    _kg_line(10, "B", "address", '"x"', 2), _kg_line(11, "B", "worksFor", "<http://x.org/Q>", 2),
    _kg_line(12, "E", "birthDate", '"1991"', 2), _kg_line(13, "E", "height", '"3"', 2),
    _kg_line(14, "A", "name", '"a"', 2),
]
