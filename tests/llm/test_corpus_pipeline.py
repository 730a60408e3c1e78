"""The corpus pipeline on odd documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_end_in_sequences(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumns({"n_chars": F.length("text").cast("long"), "n_lines": F.lit(-5), "n_repeats": F.lit("own"), "lang": F.lit("en")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    names, stages = zip(*corpus_pipeline.STAGES, strict=True)
    assert names == ("quality classifier", "line dedup", "near duplicates", "source mix", "best-fit packing")
    left, known = docs, {r.doc_id for r in docs.collect()}
    for stage in stages[:-1]:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns == docs.columns and {r.doc_id for r in left.collect()} <= known
        assert left.filter("score != 'own' or n_lines != -5 or n_repeats != 'own'").count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in left.collect()} != set()
