"""How far the word use of each source lies from that of the others of its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorwin.sources.scratch import stored

# UTF-8 bytes: A-Z become a-z, and a blank stands for all of ASCII that is no letter.
WORD_BYTES = bytes(b + 32 if b in range(65, 91) else b if b in range(97, 123) or b > 127 else 32 for b in range(256))
SHARE_UNIT = 1_000_000_000
SMOOTHING = 5
MAX_TERMS = 2**31 - 1
MAX_SUMS = 2**24


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words in billionths, at least 1, in whole numbers."""
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(19,0)")) + 1


def _distinct_words(texts: DataFrame) -> DataFrame:
    """The different words of each text, each behind its language in hexadecimal digits and a blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ends = [], [0]
            for lang, text in zip(batch.column(0), batch.column(2)):
                mark = b"\n" + lang.as_py().hex().encode() + b" "
                words = dict.fromkeys(text.as_py().translate(WORD_BYTES).split())
                parts += [mark, mark.join(words)] if words else []
                ends.append(ends[-1] + len(words))
            # One buffer for all words: each begins where the line break before it was.
            joined = np.frombuffer(b"".join(parts), np.uint8)
            breaks = np.flatnonzero(joined == 10)
            starts = np.append(breaks - np.arange(len(breaks)), len(joined) - len(breaks)).astype(np.int32)
            words = pa.StringArray.from_buffers(len(breaks), pa.py_buffer(starts), pa.py_buffer(joined[joined != 10]))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)], names=["words"])

    return texts.mapInArrow(run, "words array<string>")


def _term_counts(texts: DataFrame, places: Broadcast) -> DataFrame:
    """How often each source uses each term: the sums of its documents' sparse count vectors.

    Each task sums up the vectors of the documents it reads, in one dense
    vector for each source that it meets, and passes the sums on when these
    vectors hold ``MAX_SUMS`` numbers. ``terms`` is the number of terms of
    the language; a source that uses none has one row with term -1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[bytes, bytes], np.ndarray] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                known = places.value.get(lang, {})
                if (lang, source) not in sums:
                    if sum(map(len, sums.values())) > MAX_SUMS:
                        yield from map(rows, sums.items())
                        sums = {}
                    sums[lang, source] = np.zeros(len(known) + 1, np.int64)
                found = np.fromiter((known.get(w, -1) for w in text.translate(WORD_BYTES).split()), np.int64)
                at, count = np.unique(found, return_counts=True)
                sums[lang, source][at] += count
        yield from map(rows, sums.items())

    def rows(entry: tuple[tuple[bytes, bytes], np.ndarray]) -> pa.RecordBatch:
        (lang, source), total = entry
        total[-1] = 0  # it counted the words that are no terms
        at = np.flatnonzero(total) if total.any() else np.array([-1])
        return pa.RecordBatch.from_arrays([*[pa.array([x] * len(at), pa.binary()).cast(pa.string()) for x in (lang, source)], pa.array(at, pa.int32()),
                                           pa.array(total[at], pa.int64()), pa.array([len(total) - 1] * len(at), pa.int64())], names=["lang", "source", "term", "n", "terms"])

    return (texts.mapInArrow(run, "lang string, source string, term int, n long, terms long")
            .groupBy("lang", "source", "term", "terms").agg(F.sum("n").alias("n")))


def _named(rows: DataFrame, places: Broadcast) -> DataFrame:
    """``rows`` with the number in ``item`` replaced by the term that it stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: list(known) for lang, known in places.value.items()}
        for batch in batches:
            items = [names[lang.encode()][at] for lang, at in zip(batch.column("lang").to_pylist(), batch.column("item").to_pylist())]
            yield batch.set_column(batch.schema.get_field_index("item"), "item", pa.array(items, pa.binary()).cast(pa.string()))

    return rows.mapInArrow(run, "lang string, source string, part string, item string, value long, rank int")


def _pair_sums(terms: DataFrame, bases: dict[str, np.ndarray]) -> DataFrame:
    """Sum over terms of what the distance of two sources gains over that of their ``bases``.

    ``terms`` has one row per kept term: its language and the sources that
    use it with their shares. All other sources have their base share, so only
    the sources in the row are compared with the rest. A gain that both
    sources of a pair report counts half each time; sums are doubled for that.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            sources, shares = batch.column(1), batch.column(2)
            for lang in set(langs):
                rows, base = np.flatnonzero(langs == lang), bases[lang]
                at, of = sources.take(pa.array(rows)), shares.take(pa.array(rows))
                term = np.repeat(np.arange(len(rows)), at.value_lengths().to_numpy())
                share, used = np.tile(base, (len(rows), 1)), np.zeros((len(rows), len(base)), bool)
                share[term, at.flatten().to_numpy()], used[term, at.flatten().to_numpy()] = of.flatten().to_numpy(), True
                total = sums.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
                for i in np.flatnonzero(used.any(0)):
                    own = share[used[:, i]]
                    gain = np.abs(own[:, [i]] - own) - np.abs(base[i] - base)
                    total[i] += (gain * (2 - used[used[:, i]])).sum(0)
        for lang, total in sums.items():
            i, j = np.nonzero(total + total.T)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array((total + total.T)[i, j], pa.int64())], names=["lang", "i", "j", "doubled"])

    return terms.mapInArrow(run, "lang string, i int, j int, doubled long").groupBy("lang", "i", "j").agg((F.sum("doubled") / 2).cast("long").alias("gain"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the word use of all sources of each language, in whole numbers throughout.

    Words are runs of letters with A-Z in lower case. A language's terms are
    its words that occur in at least ``min_docs`` of its documents. A group's
    share of a term is ``1 + floor(10^9 (count + 5) / (all counts + 5 terms))``.
    Null texts, languages and sources count as empty strings; a table without
    rows gives none.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part 'pair' has a row for each other source of the language, with the
    absolute difference of both sources' shares summed over all terms (0 for
    a language without terms). Part 'term' has the ``top_terms`` terms
    whose share in the source exceeds that in the language most. Ranks follow
    falling values, then rising items.

    One count vectoriser learns the terms of all languages, as each word carries
    its language. Its vocabulary passes through the driver to all tasks, so memory
    there grows with the number of terms (some 200 bytes each), not with the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in (lang_col, source_col, text_col)])
    model = CountVectorizer(inputCol="words", minDF=float(min_docs), vocabSize=MAX_TERMS).fit(_distinct_words(texts))
    places: dict[bytes, dict[bytes, int]] = {}
    for lang, term in sorted(word.encode().split(b" ") for word in model.vocabulary):
        known = places.setdefault(bytes.fromhex(lang.decode()), {})
        known[term] = len(known)  # numbers sort as their terms
    vocabulary = spark.sparkContext.broadcast(places)
    n = stored(_term_counts(texts, vocabulary), "source-word-counts")

    groups = (n.groupBy("lang", "source", "terms").agg(F.sum("n").alias("total"))
              .withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
              .withColumn("base", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)))
    groups = stored(groups, "source-groups")
    bases: dict[str, list] = {}
    for row in groups.select("lang", "base").orderBy("lang", "i").toLocalIterator():
        bases.setdefault(row["lang"], []).append(row["base"])

    n = n.where("term >= 0").drop("terms")
    shares = n.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    used = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("i", "share")).alias("s")).select("lang", "s.i", "s.share")
    gains = _pair_sums(used, {k: np.array(v, np.int64) for k, v in bases.items()})
    one, other = groups.alias("one"), groups.alias("other")
    pairs = (one.join(other, (F.col("one.lang") == F.col("other.lang")) & (F.col("one.i") != F.col("other.i")))
             .select("one.lang", "one.source", F.col("other.source").alias("item"), F.col("one.i").alias("i"), F.col("other.i").alias("j"),
                     (F.col("one.terms") * F.abs(F.col("one.base") - F.col("other.base"))).alias("apart"))
             .join(gains, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("apart") + F.coalesce("gain", F.lit(0))).alias("value")))

    whole = n.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    whole = (whole.join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms")), "lang")
             .select("lang", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("usual")))
    typical = (shares.join(whole, ["lang", "term"]).where("share > usual")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(_named(typical, vocabulary))
