"""How the mix fetches its text."""

from __future__ import annotations

from hearth.llm.mixing import mix_sources


def test_slots_of_the_mix_are_not_sent_to_every_task(spark, capsys):
    documents = spark.createDataFrame([(1, "some words", "a")], "doc_id long, text string, source string")
    mix_sources(documents).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "block" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_words_are_not_counted_only_to_filter_rows(spark):
    documents = spark.createDataFrame(
        [(1, "some words", "a"), (2, " \t\n", "a"), (3, None, None), (4, "", "b"), (5, "\u00a0", "b")], "doc_id long, text string, source string"
    )
    mixed = mix_sources(documents)
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]
    assert {row.doc_id: row.size for row in mixed.collect()} == {1: 2, 2: 0, 3: 0, 4: 0, 5: 1}
