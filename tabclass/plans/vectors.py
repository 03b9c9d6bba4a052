"""Jobs on the shared embedding and document tables: float-vector kNN and language balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.functions.hashing import stable_hash
from tabclass.operators.neighbors import knn_classify
from tabclass.operators.sampling import undersample
from tabclass.sources.tables import read_table


def usable_vectors(df: DataFrame, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """Rows with a label and a complete vector of the most common length (ties to the longer).

    Returns the rows and that length.  Only the per-length counts reach the
    driver.
    """
    clean = df.where(
        F.col(label_col).isNotNull()
        & F.col(vector_col).isNotNull()
        & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x))
    ).withColumn("_len", F.size(vector_col))
    best = clean.groupBy("_len").count().orderBy(F.col("count").desc(), F.col("_len").desc()).first()
    if best is None:
        return clean.drop("_len"), 0
    length = int(best["_len"])
    return clean.where(F.col("_len") == length).drop("_len"), length


def knn_classify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out embedding vectors classified by an exact 3-NN vote over float distances."""
    rows, length = usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding", "label")
    cols = [f"e{i}" for i in range(length)]
    flat = rows.select(
        "vec_id", "label", *[F.col("embedding")[i].cast("double").alias(c) for i, c in enumerate(cols)]
    )
    is_test = F.pmod(stable_hash(presets.SPLIT_SALT, "vec_id"), F.lit(100)) >= presets.TRAIN_PERCENT
    test = flat.where(is_test)
    train = flat.where(~is_test)
    out = knn_classify(test, train, cols, "label", ["vec_id", "label"], k=presets.KNN_K, dtype="double")
    return out.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"))


def undersample_documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the n documents with the smallest h('bal', doc_id); n = smallest language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang").where(F.col("lang").isNotNull())
    return undersample(docs, "lang", ["doc_id"], n=None, salt=presets.BALANCE_SALT, order_cols=["doc_id"]).select(
        "doc_id", "lang"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns.

KNN_CLASSIFY_EMBEDDINGS_SQL = """
WITH clean AS (
  SELECT vec_id, label, embedding, len(embedding) AS n FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
mode AS (SELECT n FROM clean GROUP BY n ORDER BY count(*) DESC, n DESC LIMIT 1),
v AS (
  SELECT clean.*, CAST('0x' || substr(md5('24:' || CAST(vec_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 67 AS is_test
  FROM clean JOIN mode USING (n)),
pairs AS (
  SELECT q.vec_id AS qid, q.label AS qlabel, t.vec_id AS tid, t.label AS tlabel,
    list_sum(list_transform(range(1, q.n + 1),
      lambda i: (CAST(q.embedding[i] AS DOUBLE) - CAST(t.embedding[i] AS DOUBLE))
         * (CAST(q.embedding[i] AS DOUBLE) - CAST(t.embedding[i] AS DOUBLE)))) AS d
  FROM v q JOIN v t ON q.is_test AND NOT t.is_test),
ranked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS rn FROM pairs) AS r
  WHERE rn <= 3),
votes AS (SELECT qid, qlabel, tlabel, count(*) AS c FROM ranked GROUP BY qid, qlabel, tlabel)
SELECT qid AS vec_id, qlabel AS label, tlabel AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY c DESC, tlabel) AS rn FROM votes) AS x
WHERE rn = 1
"""

UNDERSAMPLE_DOCUMENTS_BY_LANGUAGE_SQL = """
WITH d AS (SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL),
n AS (SELECT min(c) AS n FROM (SELECT lang, count(*) AS c FROM d GROUP BY lang) AS g)
SELECT doc_id, lang FROM (
  SELECT doc_id, lang, row_number() OVER (
    PARTITION BY lang ORDER BY CAST('0x' || substr(md5('bal:' || CAST(doc_id AS VARCHAR)), 1, 8) AS BIGINT), doc_id
  ) AS rn FROM d) AS r
WHERE rn <= (SELECT n FROM n)
"""
