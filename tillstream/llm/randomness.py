"""Classify strings as random or ordinary identifiers using two character-level Markov models.

Sample generation, transition counting and scoring use only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.expressions import let

# Markov states by character class. State 0 covers the start of a string and all other characters.
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/", "_-")
ALPHABET = "".join(_CLASSES)
_STATE_CLASSES = [
    0,
    *(class_id for class_id, members in enumerate(_CLASSES, 1) for _ in members),
]
_NUM_STATES = len(_STATE_CLASSES)
# Interpolation weight of the class-level transition probability. This smoothing keeps unseen letter
# pairs from being scored as random.
_CLASS_WEIGHT = 0.2

# The alphabets that keys and tokens are commonly drawn from.
RANDOM_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "_-",
)
# Words that are common in identifiers, regardless of the corpus language.
IDENTIFIER_WORDS = """
    abstract access account adapter address application array async auth background balance base
    buffer build by cache callback change check class client column command config connection
    content context controller count create current customer data default delete directory display
    document download element engine environment error event exception execute factory field file
    filter find format function get group handler header helper http image index input instance
    interface item java json key layout length library list listener load local lock manager map max
    message method module name network node number object option order output package parse path
    policy process project provider public query queue read record request resource response result
    search server service session set size source state stream string system table task test thread
    time type update user util validate value version view window worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def score(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio per character, or 0 for an empty string.

        A positive score means the string is more likely random than ordinary.
        """
        lookup = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        transitions = _transition_indices(candidate)
        total = F.aggregate(
            transitions, F.lit(0.0), lambda acc, transition: acc + lookup[transition]
        )
        return total / F.greatest(F.length(candidate), F.lit(1))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to the strings in ``sample``, labelled by the boolean ``is_random``.

    Rows with a null in either column are ignored. Without samples, every score is 0. Only the
    transition counts are collected to the driver: at most two for each pair of the 67 states.
    """
    transitions = samples.select(
        "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    counts = transitions.groupBy("is_random", "step").count().collect()
    random_probs, ordinary_probs = (
        _transition_probabilities(
            Counter(
                {
                    transition: n
                    for is_random, transition, n in counts
                    if is_random is label
                }
            )
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(round(math.log(p / q), 3) for p, q in zip(random_probs, ordinary_probs))
    )


def labelled_samples(
    docs: DataFrame, sample_docs: int = 200, n_synthetic: int = 10_000
) -> DataFrame:
    """Generate training data for a corpus without labelled secrets.

    Produces ``n_synthetic`` random strings and as many identifiers built from `IDENTIFIER_WORDS`.
    More identifiers are built from the words of about ``sample_docs`` documents, sampled by hash,
    so that long words in the corpus's own languages are also scored as ordinary.
    """
    ids = docs.sparkSession.range(n_synthetic)
    alphabet = _seeded_choice(F.lit(list(RANDOM_ALPHABETS)), F.col("id"))
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda index: alphabet.substr(
            _seeded_random_int(F.length(alphabet), F.col("id"), index) + 1, F.lit(1)
        ),
    )
    random_samples = ids.select(F.array_join(characters, "").alias("sample"))

    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    common_words = F.array(
        *(_seeded_choice(vocabulary, F.col("id"), F.lit(index)) for index in range(3))
    )
    stride = max(1, math.ceil(docs.count() / sample_docs))
    texts = (
        docs.select("text")
        .filter(_seeded_random_int(F.lit(stride), F.col("text")) == 0)
        .distinct()
    )
    phrase_pattern = F.lit(r"\b[A-Za-z]{1,24} [A-Za-z]{1,24} [A-Za-z]{1,24}\b")
    phrases = texts.select(
        F.explode(F.regexp_extract_all("text", phrase_pattern, 0)).alias("phrase")
    )
    words = ids.select(common_words.alias("words")).union(
        phrases.select(F.split("phrase", " "))
    )
    ordinary_samples = words.select(_build_identifier(F.col("words")).alias("sample"))
    return random_samples.withColumn("is_random", F.lit(True)).unionByName(
        ordinary_samples.withColumn("is_random", F.lit(False))
    )


def _build_identifier(words: Column) -> Column:
    """Build a three-word identifier in a common naming convention, or a plain number."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    number = _seeded_random_int(F.lit(10**12), words).cast("string")
    styles = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        pascal_case,
        F.concat(words[0], F.initcap(words[1]), F.initcap(words[2])),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("-", words[0], words[1], F.right(number, F.lit(4))),
        number,
    )
    return _seeded_choice(styles, words, F.lit("style"))


def _seeded_random_int(upper_bound: Column, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64(*seeds), upper_bound)


def _seeded_choice(choices: Column, *seeds: Column) -> Column:
    return F.get(choices, _seeded_random_int(F.size(choices), *seeds).cast("int"))


def _transition_indices(text: Column) -> Column:
    """Return the flat index of the state transition into each character."""
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(ALPHABET))
        ),
        lambda states: F.transform(
            states,
            lambda state, index: F.coalesce(F.get(states, index - 1), F.lit(0))
            * _NUM_STATES
            + state,
        ),
    )


def _transition_probabilities(counts: Counter[int]) -> list[float]:
    """Return every transition's probability, smoothed with the class-level probability."""
    class_sizes = Counter(_STATE_CLASSES)
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for transition, count in counts.items():
        source, target = divmod(transition, _NUM_STATES)
        state_totals[source] += count
        class_totals[_STATE_CLASSES[source]] += count
        class_pair_counts[_STATE_CLASSES[source], _STATE_CLASSES[target]] += count

    def estimate_probability(source: int, target: int) -> float:
        from_class = _STATE_CLASSES[source]
        to_class = _STATE_CLASSES[target]
        class_prob = (class_pair_counts[from_class, to_class] + 1) / (
            class_totals[from_class] + len(class_sizes)
        )
        prior = class_prob / class_sizes[to_class]
        state_prob = (counts[source * _NUM_STATES + target] + prior) / (
            state_totals[source] + 1
        )
        return _CLASS_WEIGHT * prior + (1 - _CLASS_WEIGHT) * state_prob

    return [
        estimate_probability(source, target)
        for source in range(_NUM_STATES)
        for target in range(_NUM_STATES)
    ]
