"""Bloom filter of bounced addresses that can be shared with other senders instead of the raw list.

This is a blocked Bloom filter: all bits for an address fall in one 64-bit word. It is built with a
grouped `bit_or` and probed with a join, so no single machine has to hold the whole filter.

The stored format can be read without Spark. Let `h` be the signed XXH64 (seed 42) of the normalised
UTF-8 address. Its word index is `word = h mod n_words`, in row `word // 1024` at offset
`word % 1024`. Let `g` be the same hash of "#" followed by the address. Its seven bit positions are
`(g >> 6 * i) & 63`. The address may have bounced only if all seven bits are set.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import bitwise_or
from cohortmail.functions.text import normalize_email

# 20 bits per address gives a false positive rate of about 0.2%.
BITS_PER_ADDRESS = 20
NUM_HASHES = 7
WORDS_PER_PAGE = 1024


def _word_index(address: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(n_words))


def _bit_mask(address: Column) -> Column:
    digest, one = F.xxhash64(F.concat(F.lit("#"), address)), F.lit(1).cast("bigint")
    positions = [
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(NUM_HASHES)
    ]
    return bitwise_or(
        F.call_function("shiftleft", one, position) for position in positions
    )


def build_bloom_filter(hard_bounces: DataFrame) -> DataFrame:
    """Build the Bloom filter as rows of `page_no`, `words` and the total word count `n_words`."""
    address = F.col("address")
    bounced = hard_bounces.select(
        normalize_email(F.col("destination")).alias("address")
    ).dropna()
    [[n_addresses]] = bounced.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(address))
    ).collect()
    n_words = (
        max(1, ceil(n_addresses * BITS_PER_ADDRESS / 64 / WORDS_PER_PAGE))
        * WORDS_PER_PAGE
    )

    word_no = F.col("word_no")
    zero_words = hard_bounces.sparkSession.range(n_words).select(
        "id", F.lit(0).cast("bigint")
    )
    words = bounced.select(_word_index(address, n_words), _bit_mask(address)).union(
        zero_words
    )
    return (
        words.toDF("word_no", "word")
        .groupBy(word_no)
        .agg(F.bit_or("word").alias("word"))
        .groupBy(F.floor(word_no / WORDS_PER_PAGE).alias("page_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct(word_no, "word"))).word.alias("words")
        )
        .withColumn("n_words", F.lit(n_words).cast("bigint"))
    )


def apply_bloom_filter(addresses: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a `maybe_bounced` flag, with no false negatives. `address` must already be normalised."""
    address = F.col("address")
    n_words = bloom_filter.select("n_words").first().n_words
    words = bloom_filter.select(
        "page_no", F.posexplode("words").alias("place", "word")
    ).select(
        (F.col("page_no") * WORDS_PER_PAGE + F.col("place")).alias("word_no"), "word"
    )
    probes = addresses.withColumns(
        {"word_no": _word_index(address, n_words), "mask": _bit_mask(address)}
    )
    maybe_bounced = F.col("word").bitwiseAND(F.col("mask")) == F.col("mask")
    joined = probes.join(words, "word_no")
    return joined.select(*addresses.columns, maybe_bounced.alias("maybe_bounced"))
