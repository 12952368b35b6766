"""Document fingerprints that grow with the text: threshold-scaled sketches of word shingles.

A sketch holds every shingle hash that falls in the lowest ``1 / scale`` of the hash range. The
threshold is the same for all texts, so a shingle is either in the sketch of every text that has
it or in none. Sketches therefore merge by union, and estimate how much of a paragraph is contained
in a book as well as they compare two paragraphs. Compare only sketches made with equal settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm.arrays import bind_once
from emberquake.llm.corpus import text_or_empty


def sketch(text: Column, scale: int = 8, shingle_words: int = 5) -> Column:
    """The sorted, distinct hashes below the threshold, as an array of longs.

    Shingles are runs of lower-cased words, split at ASCII white space; a text with fewer words
    is one shingle. A null, empty or blank text has the empty sketch, as a very short one may.
    """
    threshold = (2**63 - 1) // scale

    def kept_hashes(words: Column) -> Column:
        def shingle_hash(first: Column, at: Column) -> Column:
            # Lambdas are interpreted, and there concat costs far less than concat_ws of a slice.
            parts = [first]
            for ahead in range(1, shingle_words):
                parts += [F.lit(" "), F.get(words, at + ahead)]
            return _hash_shingle(F.concat(*parts))

        shingles = F.size(words) - (shingle_words - 1)
        hashes = (
            F.when(F.size(words) == 0, F.array())
            .when(shingles < 1, F.array(_hash_shingle(F.array_join(words, " "))))
            .otherwise(F.transform(F.slice(words, 1, shingles), shingle_hash))
        )
        return F.sort_array(
            F.array_distinct(F.filter(hashes, lambda value: value <= threshold))
        )

    return bind_once(_split_words(F.lower(F.coalesce(text, F.lit("")))), kept_hashes)


def _split_words(text: Column) -> Column:
    """Split at ASCII white space. Splitting at one character spares a regex match per word."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hash_shingle(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)


def with_sketches(docs: DataFrame, scale: int = 8, shingle_words: int = 5) -> DataFrame:
    """Add each document's ``sketch``, in one pass without a shuffle.

    Equal texts have equal sketches, and a null or empty text has the empty one. Ids and repeats
    play no part; other columns and empty tables are handled as the package describes.
    """
    return docs.withColumn("sketch", sketch(text_or_empty(), scale, shingle_words))


def merge(*sketches: Column) -> Column:
    """The sketch of the shingles of several texts together."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too, from 0 to 1.

    An empty sketch is evidence of nothing: it scores 1 against another empty one, and else 0.
    """
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(share, (F.size(whole) == 0).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as one string: 16 lower-case hex digits for each hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )
