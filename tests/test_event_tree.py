"""The report on the event-name tree equals a plain count of users and events per node."""

import re
from datetime import date

from slotmill.operators import usage


def test_event_tree_report_equals_a_plain_count(spark):
    names = ["a.", "a.b.", "a.b.c.", "a.b-c.", "a.bc.d.", "a-b.", "a..b.", "é.ü.", "é.", "no.dot", "no.dot.", ".", "", None]
    events = [(project, name, uid, len(name or "") + (uid or 0), date(2024, 1, 1 + i % 5))
              for project in ("p", "q") for i, name in enumerate(names) for uid in (1, 2, 3, None) if (i + (uid or 0)) % 3]
    events += events[::2] + [(None, "a.b.", 1, 5, date(2024, 1, 9))]
    facts = spark.createDataFrame(events, "project string, event string, seq_uid long, value long, event_date date").repartition(3)
    catalog = spark.createDataFrame([("p", "a.unused.", False), ("p", "a.b.", False), ("q", "gone.", True)], "project string, event string, deleted boolean")

    below = {}
    for project, name, uid, value, _ in events:
        dotted = name and name.rstrip(".") + "." if name != "." else "."
        for end in [m.end() for m in re.finditer(r"\.", dotted or "")]:
            below.setdefault((project, dotted[:end]), []).append((uid, value))
    expected = {(p, n): (n.count("."), len(rows), len({u for u, _ in rows}) if p else 0, sum(v for _, v in rows)) for (p, n), rows in below.items()}
    expected["p", "a.unused."] = (2, 0, 0, 0)
    report = usage.event_tree_report(facts, catalog)
    assert {(r.project, r.node): (r.depth, r.events, r.users, r.total) for r in report.collect()} == expected
    assert usage.event_tree_report(facts.limit(0), catalog.limit(0)).count() == 0

    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(project" in plan
    assert not re.search(r"hashpartitioning\(project#\d+, node#\d+, seq_uid#", plan), "users are listed again for every node"
