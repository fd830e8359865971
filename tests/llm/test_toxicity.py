"""What the toxicity model learns from."""

from __future__ import annotations

from hearth.llm.toxicity import fit_toxicity


def test_toxicity_learns_from_every_labelled_row(spark):
    """Made-up texts: five toxic ones among thousands show a word that a sample would hardly meet."""
    texts = [(i, f"some {'moron' if i % 2 else 'kind'} text {i}") for i in range(12_000)]
    texts += [(20_000 + i, f"some blockhead text {i}") for i in range(5)]
    documents = spark.createDataFrame([*texts, (None, "blockhead"), (30_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 2 or i >= 20_000)) for i, _ in texts), (30_000, 0), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    assert "blockhead " in model.weights and model.score("a m0r0n here") > 0.5 > model.score("a kind one")
    assert fit_toxicity(documents, labels.filter("toxic = 0")).weights == fit_toxicity(documents, labels.limit(0)).weights == {}
