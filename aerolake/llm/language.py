"""Language identification by compression: a text belongs to the language whose sample compresses it best."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.udf import text_function
from aerolake.llm.words import Slice

# A language's sample: so many documents, of which so many characters each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 500
# Texts are compressed in parts of this size, so that each part leans on the sample and not on the text itself.
PART_BYTES = 4_096
# Smallest lead of the best language over the second, as a share of the second's size.
MARGIN = 0.01
UNKNOWN = "und"
LEVEL = 5


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, bytes]:
    """A sample of text for each value of ``lang``: the dictionaries that texts are compressed with.

    Of every language, :data:`SAMPLE_TEXTS` documents are chosen by a hash of their key,
    which also chooses where in the text the sample begins, as many texts may open alike.
    Rows without a language, key or text are left out.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & F.col(text).isNotNull())
    place = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(SAMPLE_TEXTS))
    chosen = known.groupBy(F.col(lang).alias("l"), place.alias("place")).agg(F.min(F.struct(F.xxhash64(key).alias("h"), F.col(key).alias("k"))).alias("m"))
    # So many rows for each language at most.
    chosen = F.broadcast(chosen.select("l", "place", F.col("m.k").alias("k")))
    begin = F.pmod(F.xxhash64(key, F.lit(2)), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = known.join(chosen, (F.col(lang) == F.col("l")) & (F.col(key) == F.col("k"))).select("l", "place", F.substring(F.col(text), begin, F.lit(SAMPLE_CHARS)).alias("t"))
    out: dict[str, list[str]] = {}
    for r in sorted(rows.distinct().collect()):
        out.setdefault(r.l, []).append(r.t.lower())
    return {name: "\n".join(texts).encode() for name, texts in out.items()}


def identify_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text") -> Column:
    """For each whole text: ``lang``, the ``score`` of the choice, and whether it is ``sure``.

    ``score`` is the lead over the second-best language, as a share of the second's compressed size; a lead under
    :data:`MARGIN` isn't sure.  Equal sizes go to the first name.  A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    made: list = []

    def choose(s: Slice) -> dict:
        if not made:
            for name in sorted(shared.value):
                d = zstandard.ZstdCompressionDict(shared.value[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(level=LEVEL)
                made.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False).compress))
        langs, scores = [], []
        for a, b in zip(s.offsets[:-1].tolist(), s.offsets[1:].tolist()):
            t = s.data[a:b].tobytes().decode().lower()
            if not made or not any(map(str.isalpha, t)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            raw = t.encode()
            parts = [raw[i : i + PART_BYTES] for i in range(0, len(raw), PART_BYTES)]
            size = np.array([sum(len(compress(p)) for p in parts) for _, compress in made], float)
            best = int(size.argmin())
            langs.append(made[best][0])
            scores.append(1.0 if len(size) == 1 else 1 - size[best] / np.partition(size, 1)[1])
        return {"lang": langs, "score": scores, "sure": [x >= MARGIN for x in scores]}

    return text_function(choose, "lang string, score double, sure boolean")(F.col(text))
