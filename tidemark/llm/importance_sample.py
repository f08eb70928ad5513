"""Sample the documents that look like a target corpus: importance resampling.

Words and word pairs are hashed into buckets and counted over all documents and
over the target's.  A document's weight is the ratio of its probabilities under the
two models; with Gumbel noise added to its logarithm, the k largest are a sample
without replacement in proportion to the weights.

A few words can make a document unwanted, and a sum over a long text would drown
them.  So documents to avoid can be named too: words and pairs proven to be more
frequent there lower the weight, and the rest of the text cannot make up for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.llm.text import Words, in_slices, runs, text_buffer
from tidemark.sources.tables import read_table

BUCKETS = 1 << 18
#: Buckets in which words of documents to avoid are counted; in fewer they would meet harmless ones.
FINE_BUCKETS = 1 << 22
#: Documents given to both rates of such a word.
FINE_PRIOR = 0.5
#: Counts that both models are given in every bucket, so rare features weigh little.
PRIOR = 10.0
#: Most documents of the target, and to avoid, that the models are fitted on; their ids are broadcast.
TARGET_SAMPLE = 100_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[ord(c) for c in ".,;:"]] = 32


def _features(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and word pair, and the number of the text it is in."""
    data, bounds = text_buffer(column)
    words = Words(_LOWER[data], bounds)
    hashes, of_word = words.hashes(), np.repeat(np.arange(len(column)), words.counts)
    pairs, same = runs(hashes, 2), of_word[1:] == of_word[:-1]
    numbers = np.concatenate([hashes, pairs[same]]) & np.uint64(buckets - 1)
    return numbers.astype(np.int64), np.concatenate([of_word, of_word[1:][same]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in in_slices(batches, "text"):
        buckets, of = _features(batch.column("text"))
        every += np.bincount(buckets, minlength=BUCKETS)
        chosen = np.array(batch.column("target").to_pylist(), bool)
        target += np.bincount(buckets[chosen[of]] if len(of) else buckets, minlength=BUCKETS)
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(every[seen]), pa.array(target[seen])], ["bucket", "every", "target"])


def _flags(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), bool)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the target, and to avoid, each fine bucket occurs."""
    for batch in in_slices(batches, "text"):
        buckets, of = _features(batch.column("text"), FINE_BUCKETS)
        of, buckets = np.divmod(np.unique(of * FINE_BUCKETS + buckets), FINE_BUCKETS)
        seen, place = np.unique(buckets, return_inverse=True)
        counts = [np.bincount(place[_flags(batch.column(name))[of]], minlength=len(seen)) for name in ("target", "avoid")]
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts)], ["bucket", "target", "avoid"])


def _proven(chosen: DataFrame) -> tuple[np.ndarray, float]:
    """Fine buckets, with both counts, that clearly more documents to avoid have, and how many of these there are per target document."""
    targets, avoided = chosen.agg(F.count_if("target"), F.count_if("avoid")).first()
    rate = avoided / max(1, targets)
    counts = (
        chosen.where("target OR avoid").select("text", "target", "avoid")
        .mapInArrow(_count_documents, "bucket long, target long, avoid long")
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("avoid").alias("avoid"))
        .where(f"avoid - target * {rate}D > 4 * sqrt(target * {rate}D) + 4")
    )
    return counts.orderBy("bucket").toPandas().to_numpy(np.int64).reshape(-1, 3).T, rate


def _penalties(batch: pa.RecordBatch, proven: np.ndarray, rate: float) -> np.ndarray:
    """Per text, the sum of log ratios over its proven buckets, without the document's own counts."""
    buckets, of = _features(batch.column("text"), FINE_BUCKETS)
    known = np.zeros(FINE_BUCKETS, bool)
    known[proven[0]] = True
    of, buckets = np.divmod(np.unique((of * FINE_BUCKETS + buckets)[known[buckets]]), FINE_BUCKETS)
    place = np.searchsorted(proven[0], buckets)
    target, avoid = (
        proven[k][place] - (_flags(batch.column(name))[of] if len(of) else 0) for k, name in ((1, "target"), (2, "avoid"))
    )
    ratio = np.minimum(0, np.log((target * rate + FINE_PRIOR) / (avoid + FINE_PRIOR)))
    return np.bincount(of, ratio, minlength=len(batch))


def _weigh(every: np.ndarray, target: np.ndarray, most: float, proven: np.ndarray, avoided: float):
    """Log ratio of both models, each without the document's own counts; both know nothing of rare features."""
    rate = target.sum() / max(1, every.sum())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            buckets, of = _features(batch.column("text"))
            own, times = np.unique(of * BUCKETS + buckets, return_counts=True)
            of, buckets = own // BUCKETS, own % BUCKETS
            inside = np.array(batch.column("target").to_pylist(), bool)[of] if len(of) else times[:0]
            ratio = np.log((target[buckets] - inside * times + PRIOR) / ((every[buckets] - times) * rate + PRIOR))
            weights = np.bincount(of, ratio * times, minlength=len(batch)).astype(np.float64)
            weights = np.minimum(weights, most)
            if proven.size:
                weights += _penalties(batch, proven, avoided)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(weights)], ["id", "log_weight"])

    return weigh


def largest(rows: DataFrame, column: str, k: int) -> tuple[float, int]:
    """A value and how many rows equal to it belong to the ``k`` largest; all above it do.

    The range is narrowed by histograms, so no more than 1,024 counts leave the cluster
    at a time and no task sorts the table.
    """
    low, high, wanted = *rows.agg(F.min(column), F.max(column)).first(), k
    while low < high:
        step = (high - low) / 1024
        place = F.least(F.lit(1023), F.floor((F.col(column) - low) / step)) if step else F.lit(0)
        inside = rows.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
        for _, n, least, most in sorted(inside.agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if n >= wanted:
                low, high = least, most
                break
            wanted -= n
    return low, wanted


def sample_like_target(
    docs: DataFrame, target_ids: DataFrame, keep: float, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
    avoid_ids: DataFrame | None = None,
) -> DataFrame:
    """Mark the share ``keep`` of the documents, sampled by likeness to those in ``target_ids``.

    Returns one row per input row: id, ``log_weight``, ``score`` (with noise) and
    ``kept``.  The noise depends on id and ``seed`` only, so reruns agree.

    With ``avoid_ids``, words typical of those documents lower the weight.  ``keep`` is
    then taken as the share of documents that are like the target, so no weight is
    above ``1 / keep``: however long a text is, it cannot be likelier than that.

    Null and empty texts have weight 1 (logarithm 0).  Repeated rows have equal
    scores; where the last place is tied, the rows with smaller ids are kept, and rows
    that tie in both are kept together.  Without any target document all weights are 1.
    """
    work = Workspace(docs.sparkSession, "importance-sample")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = rows
    for name, ids in (("target", target_ids), ("avoid", target_ids.limit(0) if avoid_ids is None else avoid_ids)):
        some = ids.select(F.col(id_column).alias("id")).distinct().orderBy(F.xxhash64("id")).limit(TARGET_SAMPLE)
        chosen = chosen.join(F.broadcast(some.withColumn(name, F.lit(True))), "id", "left").withColumn(name, F.coalesce(name, F.lit(False)))
    most = math.inf if avoid_ids is None or not keep else -math.log(keep)
    proven, avoided = (np.empty((3, 0), np.int64), 0.0) if avoid_ids is None else _proven(chosen)
    counts = chosen.select("text", "target").mapInArrow(_count, "bucket long, every long, target long").groupBy("bucket").agg(F.sum("every"), F.sum("target")).toPandas()
    tables = np.zeros((2, BUCKETS), np.float32)
    tables[:, counts.iloc[:, 0].to_numpy(np.int64)] = counts.iloc[:, 1:].to_numpy().T
    kind = rows.schema["id"].dataType.simpleString()
    uniform = F.expr(f"(shiftrightunsigned(xxhash64({seed}L, id), 11) + 0.5D) / power(2D, 53)")
    scored = work.store(
        chosen.mapInArrow(_weigh(*tables, most, proven, avoided), f"id {kind}, log_weight double").withColumn("score", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    k = round(keep * scored.count())
    result = scored.withColumnRenamed("id", id_column)
    if not k:
        return result.withColumn("kept", F.lit(False))
    edge, ties = largest(scored, "score", k)
    tied = scored.where(F.col("score") == edge).orderBy("id").limit(ties).agg(F.max("id")).first()[0]
    at_edge = (F.col("score") == edge) & F.coalesce(F.col(id_column) <= F.lit(tied), F.lit(True))
    return result.withColumn("kept", (F.col("score") > edge) | at_edge)


def sampled_documents(spark, data_dir: str) -> DataFrame:
    """Sample the whole ``documents`` table towards its labelled good and harmless documents.

    As many are kept as the labels let expect to be both good and harmless.
    """
    labels = read_table(spark, data_dir, "labels").where("quality IS NOT NULL AND toxic IS NOT NULL")
    good, toxic = labels.where("quality = 1 AND toxic = 0"), labels.where("toxic = 1")
    share = labels.agg(F.avg(F.expr("double(quality = 1 AND toxic = 0)"))).first()[0]
    return sample_like_target(read_table(spark, data_dir, "documents"), good, 1.0 if share is None else share, avoid_ids=toxic)
