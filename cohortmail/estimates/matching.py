"""Entity resolution: identify accounts that belong to the same person.

Two accounts must match on both email address and name. Neither is sufficient alone, because
households share addresses and unrelated people share names. To avoid pairwise comparisons, each
account gets a few match keys, built so that similar spellings share a key. Accounts with a shared
key are then grouped into connected components.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.functions.text import domain_of, lower, mailbox_of
from cohortmail.operators.domains import find_common_domains, nearest_domain
from cohortmail.operators.graph import group_by_shared_keys
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import materialize, temporary_folder

# In shorter words, a single edit usually gives a different name rather than a typo.
MIN_TYPO_WORD_LENGTH = 5

# Plausible rates for one specific misspelling of a word. TYPO_RATE covers insertions, deletions and
# adjacent transpositions. Substitutions get a lower rate, as distinct names often differ that way.
TYPO_RATE = 0.05
SUBSTITUTION_RATE = 0.002

# Matches one address in a field that may contain several, or use the `Name <address>` format.
_ADDRESS_CHARACTER = r'[^\s\p{Z}\x{FEFF}<>,;"@]'
_ADDRESS = f"(?<!{_ADDRESS_CHARACTER}){_ADDRESS_CHARACTER}++@{_ADDRESS_CHARACTER}++"

_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(
        F.translate(lower(text), _LATIN_LETTERS, _UNACCENTED), r"\p{M}", ""
    )


def _find_likely_typos(
    tokens: DataFrame, word_counts: DataFrame, in_last_letter: bool
) -> DataFrame:
    """Return rows whose `word` is a likely typo within its `context`, with the correction in `meant`.

    Among words one edit apart, the most frequent in `word_counts` is treated as canonical. A variant
    counts as a typo only if the expected typo rate explains its frequency; otherwise it is treated
    as a distinct word.
    """
    # Symmetric delete: words one edit apart are equal after deleting a character from one or both.
    word = F.col("word")
    position = F.col("place")
    join_keys = ["context", "shortened"]
    n_positions = F.when(
        F.length(word) >= MIN_TYPO_WORD_LENGTH, F.length(word) - int(not in_last_letter)
    )
    deletion_variant = F.concat(
        F.left(word, position - 1), F.substr(word, position + 1)
    )
    variants = (
        tokens.join(prepare_for_skew_join(word_counts), "word")
        .withColumn("place", F.explode(F.sequence(F.lit(0), n_positions.otherwise(0))))
        .withColumn("shortened", F.xxhash64(deletion_variant))
    )
    most_frequent = variants.groupBy(join_keys).agg(
        F.max(F.struct("n_uses", "word")).alias("commonest")
    )
    canonical = F.col("commonest.word")
    n_uses = F.col("n_uses")
    n_canonical = F.col("commonest.n_uses")
    is_anagram = F.sort_array(F.split(word, "")) == F.sort_array(F.split(canonical, ""))
    is_indel_or_swap = (F.length(word) != F.length(canonical)) | is_anagram
    expected_typos = TYPO_RATE * n_canonical
    typo_upper_bound = 1 + expected_typos + F.sqrt(expected_typos)
    max_typos = F.when(is_indel_or_swap, typo_upper_bound).otherwise(
        SUBSTITUTION_RATE * n_canonical
    )
    typos = variants.join(prepare_for_skew_join(most_frequent), join_keys).filter(
        (word != canonical) & (n_uses <= max_typos)
    )
    return typos.select(*tokens.columns, canonical.alias("meant"))


def _count_accounts_per_word(tokens: DataFrame) -> DataFrame:
    """Count distinct accounts per `word`."""
    distinct_tokens = tokens.select("user_id", "word").distinct()
    return distinct_tokens.groupBy("word").agg(F.count("*").alias("n_uses"))


def _normalise_addresses(
    contacts: DataFrame, common_domains: Sequence[str]
) -> DataFrame:
    """Parse contact emails into `user_id`, `mailbox` and `domain`.

    Punctuation and plus tags are stripped from the mailbox. Misspelt common domains are corrected.
    """
    extracted = F.regexp_extract_all(
        _normalise_text(F.col("email")), F.lit(_ADDRESS), 0
    )
    address = F.col("address")
    domain = F.col("domain")
    parsed = contacts.select("user_id", F.explode(extracted).alias("address")).select(
        "user_id",
        F.regexp_replace(mailbox_of(address), r"\+.*|[._-]", "").alias("mailbox"),
        domain_of(address).alias("domain"),
    )
    corrected_domain = F.coalesce(
        F.when(
            ~domain.isin(common_domains), nearest_domain(domain, common_domains)["name"]
        ),
        domain,
    )
    return parsed.withColumn("domain", corrected_domain)


def _inboxes(addresses: DataFrame) -> DataFrame:
    """Return distinct `user_id` and `inbox` pairs for original and domain-corrected addresses."""
    tokens = addresses.withColumnsRenamed({"mailbox": "context", "domain": "word"})
    multi_domain_flags = tokens.groupBy("context").agg(
        (F.min("word") < F.max("word")).alias("varies")
    )
    candidates = tokens.join(
        prepare_for_skew_join(multi_domain_flags.filter("varies")),
        "context",
        "left_semi",
    )
    corrected = _find_likely_typos(
        candidates, _count_accounts_per_word(tokens), in_last_letter=True
    )
    inbox = F.concat_ws("@", "context", F.coalesce("meant", "word"))
    return (
        union_all([tokens, corrected])
        .select("user_id", inbox.alias("inbox"))
        .distinct()
    )


def _normalise_names(users: DataFrame) -> DataFrame:
    """Return `user_id`, the tokenised name (`words`) and its order-independent hash (`signature`)."""
    words = F.array_distinct(
        F.regexp_extract_all(_normalise_text(F.col("name")), F.lit(r"\p{L}+"), 0)
    )
    zero = F.lit(0).cast("bigint")
    signature = F.aggregate(
        "words", zero, lambda acc, word: acc.bitwiseXOR(F.xxhash64(word))
    )
    names = users.select("user_id", words.alias("words")).distinct()
    return names.filter(F.size("words") > 0).withColumn("signature", signature)


def _correct_name_typos(name_tokens: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Map likely misspelt names to the signature of the canonical name in the same inbox.

    A different last letter is not treated as a typo, since it distinguishes Mario from Maria.
    """
    tokens = name_tokens.withColumn("context", F.struct("inbox", "other_words"))
    typos = _find_likely_typos(tokens, word_counts, in_last_letter=False)
    return typos.withColumn(
        "signature", F.col("other_words").bitwiseXOR(F.xxhash64("meant"))
    )


def _complete_partial_names(name_tokens: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map names missing one word to the signature of the full name in the same inbox.

    The full name must be unambiguous. Otherwise a partial name would link siblings, or all accounts
    that share a placeholder address.
    """
    full_names = (
        name_tokens.filter(F.col("n_words") > 2)
        .groupBy("inbox", F.col("other_words").alias("signature"))
        .agg(F.min("signature").alias("fuller"), F.max("signature").alias("last"))
        .filter(F.col("fuller") == F.col("last"))
    )
    partial_matches = accounts.join(
        prepare_for_skew_join(full_names), ["inbox", "signature"]
    )
    return partial_matches.withColumn("signature", F.col("fuller"))


def _build_match_keys(accounts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each account as a `node`, with a row for each match `key` (inbox, name signature)."""
    name_tokens = (
        accounts.withColumn("n_words", F.size("words"))
        .withColumn("word", F.explode("words"))
        .withColumn("other_words", F.col("signature").bitwiseXOR(F.xxhash64("word")))
    )
    return union_all(
        df.select(
            F.col("user_id").alias("node"), F.struct("inbox", "signature").alias("key")
        )
        for df in (
            accounts,
            _correct_name_typos(name_tokens, word_counts),
            _complete_partial_names(name_tokens, accounts),
        )
    )


def match_accounts(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Resolve each `user_id` to a `person_id`, with `n_accounts` and an `is_primary` flag.

    `person_id` is the person's lowest account ID. Only that primary account needs the welcome
    sequence. Name matching ignores case, accents and word order, and tolerates one likely typo or
    one missing word. Identical names in an inbox always match, however many accounts share it.
    """
    with temporary_folder(users.sparkSession, "matching") as temp_dir:
        inboxes = _inboxes(
            materialize(
                _normalise_addresses(contacts, find_common_domains(contacts)), temp_dir
            )
        )
        names = materialize(_normalise_names(users), temp_dir)
        accounts = materialize(inboxes.join(names, "user_id"), temp_dir)
        is_shared = (F.min("user_id") < F.max("user_id")).alias("is_shared")
        shared_inboxes = accounts.groupBy("inbox").agg(is_shared).filter("is_shared")
        candidates = materialize(
            accounts.join(prepare_for_skew_join(shared_inboxes), "inbox", "left_semi"),
            temp_dir,
        )
        word_counts = _count_accounts_per_word(
            names.withColumn("word", F.explode("words"))
        )
        match_keys = materialize(_build_match_keys(candidates, word_counts), temp_dir)
        clusters = group_by_shared_keys(
            users.select(F.col("user_id").alias("node")).distinct(), match_keys
        )
    clusters = clusters.toDF("user_id", "person_id", "n_accounts")
    return clusters.withColumn("is_primary", F.col("user_id") == F.col("person_id"))
