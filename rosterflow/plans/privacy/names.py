"""Dictionary-based detection of names and postal addresses in free text.

These follow no fixed pattern, so the stored profiles serve as the dictionary. Profiles and texts are
tokenized the same way. Matching a stored term's prefix gives a candidate start position and a length in
words, which supports terms of any length. The full span is then looked up in the dictionary.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.json_text import unescape_unicode
from rosterflow.operators.frames import union_with_source
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.plans.privacy.lake import TEXT_TABLES
from rosterflow.session import materialize, run_together
from rosterflow.sources.tables import read_table

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:['-][\p{L}\p{M}\p{N}]++)*+"
_NAME_START_PATTERN = r"^[\p{Lu}\p{Lt}\p{Lo}]"
_NUMBER_START_PATTERN = r"^\p{N}"

# Text tokens keep their trailing punctuation, so words separated by it aren't mistaken for an unknown person's name.
_PUNCTUATION = ".,;:!?<"

# Common honorifics that may prefix a stored name.
_TITLES = (
    "dr",
    "madame",
    "mademoiselle",
    "miss",
    "monsieur",
    "mr",
    "mrs",
    "ms",
    "mx",
    "prof",
    "sir",
)

# Matches the delimiters and key between two adjacent values of a JSON object, quoted or not.
_FIELD_SEPARATOR_PATTERN = r'"?\s?,\s*+"?\w++["\s]:\s*+"?'

_RECORD_KEY = ("dataset", "record_ref")
_TEXT_KEY = (*_RECORD_KEY, "text_hash")
_ROLES = ("name", "address", "street", "first", "last", "title")


def free_text_name_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names and street addresses in the lake tables and logs, with the evidence for each match."""
    texts = {
        table.name: table.read(spark, data_dir).select(
            F.concat_ws(":", *table.keys).alias("record_ref"),
            F.col(table.text).alias("text"),
        )
        for table in TEXT_TABLES
    }
    return find_mentions(
        union_with_source(texts, "dataset"),
        read_table(spark, data_dir, "stored_profiles"),
    )


def find_mentions(texts: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """Return one row per record and name or address found in `texts`, excluding mentions nested in longer ones.

    `evidence` is 'stored_profile' for an exact, case-insensitive match on a stored name or address, and the
    `stored_profiles` column counts the matching profiles. It is 'known_parts' for an unknown person whose first
    and last names both occur in the store, or for a different house number on a known street. It is 'title'
    for any other name preceded by an honorific found in the store. `texts` is scanned twice.
    """
    profile_terms = materialize(_extract_profile_terms(stored_profiles))
    first_word_hashes, prefixes, dictionary = run_together(
        texts.sparkSession,
        lambda: Lookup.of(
            profile_terms.select(F.explode("openers").alias("opener")).distinct()
        ),
        lambda: Lookup.of(profile_terms.select(F.inline("heads")).dropna().distinct()),
        lambda: Lookup.of(
            profile_terms.select(F.explode("terms").alias("term"))
            .dropna()
            .groupBy("term")
            .count()
        ),
    )
    spans = _find_candidate_spans(
        texts.withColumn("text_hash", F.xxhash64("text")), first_word_hashes, prefixes
    )
    # With a plain `explode`, the optimizer would infer a non-empty filter that evaluates all terms a second time.
    terms = F.explode_outer("terms").alias("role", "term")
    candidates = spans.select("*", terms).drop("terms").dropna(subset="term")
    matches = lookup_join(
        candidates, dictionary, ["term"], [*_RECORD_KEY, "place"], costly=True
    )
    role_counts = matches.groupBy(*_TEXT_KEY, "place", "length", "mention").agg(
        *(
            F.max(F.when(F.col("role") == role, F.col("count")).otherwise(0)).alias(
                role
            )
            for role in _ROLES
        )
    )
    evidence = (
        F.when(F.greatest("name", "address") > 0, "stored_profile")
        .when((F.least("first", "last") > 0) | (F.col("street") > 0), "known_parts")
        .when(F.col("title") > 0, "title")
    )
    span_end = F.col("place") + F.col("length")
    preceding_window = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("place", F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mentions = (
        role_counts.withColumn("evidence", evidence)
        .dropna(subset="evidence")
        .withColumn(
            "is_inner",
            F.coalesce(
                F.max(span_end).over(preceding_window) >= span_end, F.lit(False)
            ),
        )
        .filter(~F.col("is_inner"))
    )
    kind = (
        F.when(F.greatest("address", "street") > 0, "address")
        .otherwise("name")
        .alias("kind")
    )
    return mentions.groupBy(*_RECORD_KEY, kind, "mention").agg(
        F.count("*").alias("occurrences"),
        F.max(F.greatest("name", "address")).alias("stored_profiles"),
        F.min("evidence").alias("evidence"),
    )


def _hash_term(role: str, *words: Column) -> Column:
    """Return a case-insensitive hash of words or word arrays, namespaced by `role`."""
    return F.xxhash64(F.lit(role), F.lower(F.concat_ws(" ", *words)))


def _hash_first_word(word: Column) -> Column:
    """Hash a term's first word, mapping all house numbers to the same value."""
    return F.when(word.rlike(_NUMBER_START_PATTERN), 0).otherwise(
        F.xxhash64(F.lower(word))
    )


def _extract_profile_terms(stored_profiles: DataFrame) -> DataFrame:
    """Return each profile's hashed `terms`, first words (`openers`) and prefixes with term word counts (`heads`)."""
    tokenized = stored_profiles.withColumns(
        {
            name: F.regexp_extract_all(name, F.lit(_WORD_PATTERN), 0)
            for name in ("full_name", "street")
        }
    )
    full_name = F.col("full_name")
    name = F.col("name")
    street = F.col("street")
    has_title = F.lower(F.get(full_name, 0)).isin(*_TITLES)
    with_name = tokenized.withColumn(
        "name",
        F.when(has_title, F.slice(full_name, 2, F.size(full_name))).otherwise(
            full_name
        ),
    )

    title_hash = F.when(has_title, _hash_term("title", F.get(full_name, 0)))
    first_name_hash = F.when(F.size(name) > 0, _hash_term("first", F.get(name, 0)))
    has_house_number = (F.size(street) > 1) & F.get(street, 0).rlike(
        _NUMBER_START_PATTERN
    )
    prefixes = (
        (
            F.when(F.size(name) > 1, _hash_term("pair", F.slice(name, 1, 2))),
            F.size(name),
        ),
        (
            F.when(F.size(street) > 1, _hash_term("pair", F.slice(street, 1, 2))),
            F.size(street),
        ),
        (
            F.when(has_house_number, _hash_term("after number", F.get(street, 1))),
            F.size(street),
        ),
        (first_name_hash, F.least(F.size(name), F.lit(2))),
        (title_hash, F.lit(2)),
    )
    terms = (
        title_hash,
        first_name_hash,
        F.when(F.size(name) > 0, _hash_term("name", name)),
        F.when(F.size(name) > 1, _hash_term("last", F.try_element_at(name, F.lit(-1)))),
        F.when(F.size(street) > 1, _hash_term("address", street)),
        F.when(
            has_house_number, _hash_term("street", F.slice(street, 2, F.size(street)))
        ),
    )
    prefix_structs = (
        F.struct(prefix.alias("head"), length.alias("length"))
        for prefix, length in prefixes
    )
    first_word_hashes = F.array(
        *(_hash_first_word(F.get(term, 0)) for term in (full_name, name, street))
    )
    return with_name.select(
        first_word_hashes.alias("openers"),
        F.array(*prefix_structs).alias("heads"),
        F.array(*terms).alias("terms"),
    )


def _with_words(texts: DataFrame) -> DataFrame:
    text = F.col("text")
    # Logged JSON splits a name across two fields and uses Unicode escapes, so normalize it to plain text first.
    plain_text = F.when(
        text.contains('":'), F.regexp_replace(text, _FIELD_SEPARATOR_PATTERN, " ")
    ).otherwise(text)
    words = F.regexp_extract_all(
        unescape_unicode(text), F.lit(f"{_WORD_PATTERN}[{_PUNCTUATION}]?"), 0
    )
    return texts.withColumn("text", plain_text).withColumn("words", words).drop("text")


def _strip_trailing_punctuation(word: Column | str) -> Column:
    return F.rtrim(word, F.lit(_PUNCTUATION))


def _find_candidate_spans(
    texts: DataFrame, first_word_hashes: Lookup, prefixes: Lookup
) -> DataFrame:
    """Return each word span that matches a stored term's prefix and length, with the `terms` to look up for it."""
    word = F.col("word")
    next_word = F.col("following")
    bigrams = _with_words(texts).select(
        *_TEXT_KEY,
        F.posexplode(
            F.arrays_zip(
                F.col("words").alias("word"),
                _drop_first_word("words").alias("following"),
            )
        ),
    )
    prefix_offsets = (
        (
            _hash_term(
                "pair",
                _strip_trailing_punctuation(word),
                _strip_trailing_punctuation(next_word),
            ),
            0,
        ),
        (
            F.when(
                word.rlike(_NUMBER_START_PATTERN),
                _hash_term("after number", _strip_trailing_punctuation(next_word)),
            ),
            0,
        ),
        (
            F.when(
                word.rlike(_NAME_START_PATTERN),
                _hash_term("first", _strip_trailing_punctuation(word)),
            ),
            0,
        ),
        (
            F.when(
                next_word.rlike(_NAME_START_PATTERN),
                _hash_term("title", _strip_trailing_punctuation(word)),
            ),
            1,
        ),
    )
    prefix_structs = F.array(
        *(
            F.struct(prefix.alias("head"), (F.col("pos") + offset).alias("place"))
            for prefix, offset in prefix_offsets
        )
    )
    # Most words don't start a term, so prefilter on a single hash before computing all four prefix hashes.
    candidate_bigrams = first_word_hashes.sift(
        bigrams.select(*_TEXT_KEY, "pos", "col.*").withColumn(
            "opener", _hash_first_word(_strip_trailing_punctuation(word))
        ),
        ["opener"],
    )
    candidate_prefixes = candidate_bigrams.select(
        *_TEXT_KEY, F.inline(prefix_structs)
    ).dropna(subset="head")
    prefix_matches = lookup_join(
        candidate_prefixes, prefixes, ["head"], [*_RECORD_KEY, "place"], costly=True
    )
    spans = Lookup.of(
        prefix_matches.select(
            *_TEXT_KEY, F.struct("place", "length").alias("span")
        ).distinct()
    )

    spans_by_text = spans.view(
        lambda df: df.groupBy(*_TEXT_KEY).agg(F.collect_list("span").alias("spans"))
    )
    tokenized = _with_words(
        spans_by_text.sift(texts, _TEXT_KEY).join(
            spans_by_text.hinted(), list(_TEXT_KEY)
        )
    )

    def add_span_words(span: Column) -> Column:
        span_with_words = span.withField(
            "words", F.slice("words", span["place"] + 1, span["length"])
        )
        return span_with_words.withField("before", F.get("words", span["place"] - 1))

    # The single-element `explode` is an optimizer barrier that avoids re-tokenizing the text for every span.
    with_barrier = tokenized.withColumn("words", F.explode(F.array("words")))
    candidate_spans = with_barrier.select(
        *_TEXT_KEY, F.inline(F.transform("spans", add_span_words))
    ).filter(F.size("words") == F.col("length"))
    stripped_words = F.col("bare")
    first_word = F.get("bare", 0)
    is_name_pair = (
        (F.col("length") == 2)
        & (first_word == F.get("words", 0))
        & F.forall(stripped_words, lambda x: x.rlike(_NAME_START_PATTERN))
    )
    terms = {
        "name": _hash_term("name", stripped_words),
        "address": _hash_term("address", stripped_words),
        "street": F.when(
            first_word.rlike(_NUMBER_START_PATTERN),
            _hash_term("street", _drop_first_word("bare")),
        ),
        "first": F.when(is_name_pair, _hash_term("first", first_word)),
        "last": F.when(is_name_pair, _hash_term("last", F.get(stripped_words, 1))),
        "title": F.when(
            is_name_pair, _hash_term("title", _strip_trailing_punctuation("before"))
        ),
    }
    return candidate_spans.withColumn(
        "bare", F.transform("words", lambda x: _strip_trailing_punctuation(x))
    ).select(
        *_TEXT_KEY,
        "place",
        "length",
        F.array_join(stripped_words, " ").alias("mention"),
        F.map_from_arrays(F.lit(list(terms)), F.array(*terms.values())).alias("terms"),
    )


def _drop_first_word(words_col: str) -> Column:
    return F.slice(words_col, 2, F.size(words_col))
