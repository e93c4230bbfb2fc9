from pyspark.sql import functions as F

from remitlake.llm import language

SAMPLES = {
    "en": "the quick reader walks through the morning market and thinks about the weather with her friends",
    "de": "der schnelle Leser geht am Morgen durch den Markt und denkt mit seinen Freunden über das Wetter nach",
    "fr": "le lecteur rapide traverse le marché du matin et pense à la météo avec ses amis pendant la journée",
}


def test_learns_languages_and_handles_odd_rows(documents):
    known = documents([(i, text, lang, None) for i, (lang, text) in enumerate(SAMPLES.items())]
                      + [(8, None, "en", None), (9, "ohne Sprache", None, None)])
    asked = documents([(1, "she thinks about the market", None, None), (2, "er denkt über den Morgen nach", None, None),
                       (3, "elle pense à ses amis", None, None), (4, None, "en", None), (5, "", None, None), (6, "12 ... 34", None, None),
                       (7, SAMPLES["en"] * 20_000, None, None), (7, SAMPLES["en"], None, None), (8, "日本語", None, None)])
    learned = language.prototypes(known)
    assert list(learned) == ["de", "en", "fr"]
    got = sorted((r["doc_id"], r["lang_pred"]) for r in language.identify(asked, learned).collect())
    assert got[:8] == [(1, "en"), (2, "de"), (3, "fr"), (4, "und"), (5, "und"), (6, "und"), (7, "en"), (7, "en")]
    assert language.identify(asked, learned).where("score < 0 OR score > 1").count() == 0


def test_nothing_learned(documents):
    table = documents([(1, "some text", None, None)])
    assert language.prototypes(table) == {}
    assert language.identify(table, {}).first()["lang_pred"] == language.UNKNOWN


def test_held_out_accuracy(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    learned = language.prototypes(table.where("doc_id % 3 > 0"))
    asked = table.where("doc_id % 3 = 0 AND text IS NOT NULL AND lang IS NOT NULL")
    right = language.identify(asked, learned, carry={"truth": F.col("lang")}).select(F.avg((F.col("truth") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
