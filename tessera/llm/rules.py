"""Quality rules: plain counts, and how far a text's distributions lie from written language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Per cent of running words, rounded, in general written text; the rest is one bin.
COMMON_WORDS = {
    "en": {"the": 6.0, "of": 3.0, "and": 2.8, "to": 2.6, "a": 2.1, "in": 2.0, "that": 1.1, "is": 1.0, "for": 0.9, "it": 0.9},
    "de": {"der": 3.0, "die": 3.0, "und": 2.5, "in": 1.7, "den": 1.2, "von": 1.0, "zu": 1.0, "das": 1.0, "mit": 0.9, "ist": 0.9},
    "fr": {"de": 4.5, "la": 2.7, "le": 2.2, "et": 2.2, "les": 1.9, "des": 1.7, "en": 1.3, "un": 1.1, "du": 1.1, "que": 1.0},
    "es": {"de": 5.5, "la": 3.8, "que": 3.0, "el": 2.8, "en": 2.6, "y": 2.5, "los": 1.7, "se": 1.2, "las": 1.1, "un": 1.1},
}
#: Per cent of characters: capitals, digits, punctuation, symbols, white space, everything else.
CHARACTERS = {
    "en": (2.5, 0.8, 2.8, 0.1, 16.5, 77.3), "de": (5.0, 0.8, 2.5, 0.1, 14.0, 77.6),
    "fr": (2.3, 0.8, 3.0, 0.1, 16.0, 77.8), "es": (2.3, 0.8, 2.5, 0.1, 16.0, 78.3),
}
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"""[.,;:!?'"()\-]"""]
MAX_CHARACTER_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.285
#: Shorter texts say too little about a distribution and pass that test.
MIN_WORDS, MIN_CHARACTERS = 100, 200


def jensen_shannon(counts: Column, total: Column, reference: list[float]) -> Column:
    """Square root of the Jensen-Shannon divergence in bits: 0 for equal shares, 1 for disjoint ones.

    ``counts`` is an array with one number for each share in ``reference``, ``total`` their sum.
    """
    whole = sum(reference)
    shares = F.array(*[F.lit(share / whole) for share in reference])

    def term(count, q):
        p = count / total
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + q * F.log2(q / middle)

    divergence = F.aggregate(F.zip_with(counts, shares, term), F.lit(0.0), lambda n, t: n + t) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``_words``: words in 3-word windows that occur twice or more.

    Windows are compared as 64-bit hashes.  Only texts with a repeat sort theirs; the windows found
    equal to a neighbour then cover 3 words each, less what the next one covers.
    """
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_windows", F.when(F.size("_hashes") < 3, F.array().cast("array<bigint>")).otherwise(F.slice(
        F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))),
        F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0)))))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(F.get("_sorted", a)["h"] == b["h"], F.lit(False))
    docs = docs.withColumn("_twice", F.filter("_sorted", lambda e, j: same(j - 1, e) | same(j + 1, e)))
    docs = docs.withColumn("_places", F.sort_array("_twice.i"))
    covered = F.aggregate(F.transform("_places", lambda p, j: F.least(
        F.lit(3), F.coalesce(F.get("_places", j + 1) - p, F.lit(3)))), F.lit(0), lambda n, c: n + c)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def quality_rules(docs: DataFrame, language: Column | None = None) -> DataFrame:
    """Judge each text by counts and by its distance from written language.

    Takes ``text``; all columns but those named here or starting with ``_`` pass through.  Adds
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long), ``base_failed`` (under 50
    words, or over half of them in repeated 3-word windows), ``character_distance`` and
    ``word_distance`` (to the closest language's shares; NULL for texts too short to tell) and
    ``kept``.  NULL and empty texts have no words, so they fail.

    ``language`` is each text's language code, such as ``ru`` or ``en-GB``.  Word shares are known for
    the languages in ``COMMON_WORDS`` only: texts in another one get no ``word_distance`` and pass that
    test.  Where the code is NULL or not given, a text is taken to be in one of the known languages.
    """
    known = F.lit(True) if language is None else F.coalesce(
        F.lower(F.regexp_extract(language, "^[A-Za-z]*", 0)).isin("", *COMMON_WORDS), F.lit(True))
    carried = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    docs = docs.select(*carried, F.coalesce("text", F.lit("")).alias("_text"), known.alias("_known"))
    docs = docs.withColumn("_words", F.array_remove(F.split("_text", SPACES), "")) \
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0))
    docs = docs.withColumn("n_words", F.size("_words").cast("long")) \
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long")) \
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")) \
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
    docs = _repeated_words(docs)

    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    either = [*listed, *(w.capitalize() for w in listed)]
    docs = docs.withColumn("_common", F.concat(F.lit(" "), F.lower(F.array_join(
        F.filter("_words", lambda w: w.isin(either)), "  ")), F.lit(" ")))
    docs = docs.withColumn("_counts", F.transform(F.array(*[F.lit(f" {w} ") for w in listed]), lambda w: (
        (F.length("_common") - F.length(F.replace("_common", w, F.lit("")))) / F.length(w)).cast("int")))
    docs = docs.withColumn("_length", F.length("_text")).withColumn("_classes", F.array(*[F.regexp_count("_text", F.lit(c)) for c in CHARACTER_CLASSES],
                                               F.col("n_symbols").cast("int"),
                                               (F.col("_length") - F.col("word_chars")).cast("int")))
    rest = F.col("_length") - F.aggregate("_classes", F.lit(0), lambda n, c: n + c)
    docs = docs.withColumn("_classes", F.concat("_classes", F.array(F.greatest(rest, F.lit(0)))))
    characters = [jensen_shannon(F.col("_classes"), F.col("_length"), list(shares)) for shares in CHARACTERS.values()]
    words = []
    for shares in COMMON_WORDS.values():
        own = F.array(*[F.get("_counts", F.lit(listed.index(w))) for w in shares])
        other = F.col("n_words").cast("int") - F.aggregate(own, F.lit(0), lambda n, c: n + c)
        words.append(jensen_shannon(F.concat(own, F.array(other)), F.col("n_words"), [*shares.values(), 100 - sum(shares.values())]))
    docs = docs.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))) \
        .withColumn("character_distance", F.when(F.col("_length") >= MIN_CHARACTERS, F.least(*characters))) \
        .withColumn("word_distance", F.when(F.col("_known") & (F.col("n_words") >= MIN_WORDS), F.least(*words)))
    close = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & \
        (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return docs.withColumn("kept", ~F.col("base_failed") & close) \
        .drop(*[c for c in docs.columns if c.startswith("_")])


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and verdict for every row of the ``documents`` table."""
    judged = quality_rules(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), F.col("lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")
