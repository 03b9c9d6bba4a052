"""Exact nearest neighbours among binary codes by multi-index hashing.

A vector's code holds the sign of each element, cut into segments.  Two codes
that differ in few bits agree, or nearly agree, on some segment.  So each pass
looks up the segment values within a radius of the query's own, and the next
pass widens the radius by one bit.  After radius r over m segments, a code not
seen yet differs by at least r + 1 bits in every segment, that is by
m * (r + 1) in all.  A query is done when its k-th verified distance is
smaller, so the result is exact.

Equal codes are searched for once, and of the rows that share a code only the
k + 1 smallest ids can matter, so a vector stored a million times costs no
more than another.  Segments grow with the logarithm of the number of rows,
which keeps the rows per segment value few, and are equally wide: a short last
one would have few values, each shared by a large part of all rows.  Once a
query has enough neighbours, codes farther away than the last of them are
dropped as soon as they are found.

Ties go to the smaller id, and a row is not its own neighbour.  Null vectors
and empty ones have no code: they are neither queries nor neighbours.  Null
elements count as zero.  Only vectors of the same length are compared.  Where there are
fewer than k others, all are returned.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

NEIGHBORS = 10
MIN_SEGMENT, MAX_SEGMENT = 8, 24
TASKS_PER_CORE, ROWS_PER_TASK = 3, 50_000


def segment_width(rows: int, elements: int) -> int:
    """Bits of a segment, about the logarithm of the number of rows, that divide ``elements`` evenly."""
    widest = max(MIN_SEGMENT, min(MAX_SEGMENT, rows.bit_length()))
    return -(-elements // -(-elements // widest))


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str, segment_bits: int, elements: int) -> DataFrame:
    """(id, code): the signs of the elements as an array of segment values, followed by the vector's length."""
    vector, length = F.col(vector_col), F.size(vector_col)

    def segment(start: int) -> Column:
        bits = range(start, min(start + segment_bits, elements))
        return sum((F.when(F.get(vector, F.lit(i)) > 0, 1 << (i - start)).otherwise(0) for i in bits), F.lit(0))

    segments = F.array(*[segment(s).cast("int") for s in range(0, elements, segment_bits)])
    own = F.slice(segments, F.lit(1), F.ceil(length / segment_bits).cast("int"))
    return vectors.where(length > 0).select(F.col(id_col).alias("id"), F.concat(own, F.array(length)).alias("code"))


def _segments(code: str) -> Column:
    return F.size(code) - 1


def _looked_up(codes: DataFrame, code: str, value: str) -> DataFrame:
    """One row for each segment of each code, with the vector's length beside the segment's number."""
    places = F.posexplode(F.slice(code, F.lit(1), _segments(code))).alias("segment", value)
    return codes.select("*", F.element_at(code, -1).alias("length"), places)


def _distance(a: str, b: str) -> Column:
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _nearest(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def hamming_neighbors(vectors: DataFrame, is_query: Column, k: int = NEIGHBORS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, neighbor_id, distance) for the rows that ``is_query`` marks, against all rows."""
    spark = vectors.sparkSession
    rows, elements = vectors.agg(F.count(vector_col), F.coalesce(F.max(F.size(vector_col)), F.lit(0))).first()
    elements = max(elements, 1)
    bits = segment_width(rows, elements)
    coded = materialize(binary_codes(vectors.withColumn(id_col, F.col(id_col).cast("long")), id_col, vector_col, bits, elements))
    smallest = Window.partitionBy("code").orderBy("id")
    first_ids = coded.distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
    codes = materialize(first_ids.groupBy("code").agg(F.collect_list("id").alias("ids")))
    # A few bytes of probes meet many rows, so a fixed number of parts, which isn't merged by size, keeps all cores busy.
    place = ["length", "segment", "value"]
    parts = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
    index = _looked_up(codes, "code", "value").repartition(parts, *place)
    asked = materialize(vectors.where(is_query).select(F.col(id_col).cast("long").alias("id")).join(coded, "id").distinct())

    open_queries = asked.select(F.col("code").alias("query"), F.lit(None).cast("int").alias("limit")).distinct()
    done, best = None, None
    for radius in range(bits + 1):
        masks = [(sum(1 << i for i in flipped),) for flipped in combinations(range(bits), radius)]
        # Fewer than three million masks, whatever the table and the radius.
        near = F.broadcast(spark.createDataFrame(masks, "mask int"))
        probes = _looked_up(open_queries, "query", "own").crossJoin(near)
        probes = probes.select("query", "limit", "length", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        hits = probes.repartition(parts, *place).join(index, place).select("query", "limit", _distance("query", "code").alias("distance"), "ids")
        hits = hits.where(F.col("limit").isNull() | (F.col("distance") <= F.col("limit")))
        found = hits.select("query", "distance", F.explode("ids").alias("id"))
        found = (found if best is None else found.unionByName(best.join(open_queries, "query", "left_semi"))).distinct()
        best = materialize(_nearest(found, k + 1).drop("place"))
        reach = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        sure = reach.where((F.col("n") > k) & (F.col("last") < _segments("query") * (radius + 1)) | F.lit(radius == bits))
        finished = best.join(sure.select("query"), "query", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        limits = reach.select("query", F.when(F.col("n") > k, F.col("last")).alias("limit"))
        open_queries = materialize(open_queries.select("query").join(sure, "query", "left_anti").join(limits, "query", "left"))
        if open_queries.isEmpty():
            break

    pairs = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(done, "query").where("query_id <> id")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("neighbor_id"), "distance")


def hamming_neighbors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest codes of every vector whose id is divisible by 100, searched among all vectors."""
    return hamming_neighbors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
