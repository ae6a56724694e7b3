"""Score documents for toxicity by the clauses that a weighted pattern grammar matches (see ``abuse_grammar``).

Labelled documents teach it two things: more insults, as whole words or as stems, and how the weights of a document's
clauses turn into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.abuse_grammar import (
    BARE_INSULT,
    SEED_WORDS,
    Role,
    clause_automaton,
    disguised_spellings,
)
from cohortcast.llm.batches import Tokens, annotate, split_batches, sanitise_text
from cohortcast.llm.corpus import sample_labels, create_large_scratch_table
from cohortcast.llm.logistic import fit_logistic, sigmoid
from cohortcast.llm.shingles import shingle_sets
from cohortcast.operators.grouping import attach_group_sizes
from cohortcast.storage import materialize, short_lived_scratch

STEM_LENGTHS = range(3, 9)
# A word or stem is an insult if it multiplies the odds of toxicity by this much, with this much evidence in nats.
MIN_ODDS_RATIO = 10.0
MIN_EVIDENCE = 12.0

# For a constant, the total clause weight, its density, and what the heaviest clause has beyond a bare insult.
DEFAULT_COEFFICIENTS = (-5.0, 1.5, 2.0, 1.5)

_CLAUSE_PUNCTUATION = '.!?;,"“”„«»'
_N_MINHASH_KEYS = 4
# A clause without any of these roles has no weight.
_TRIGGER_ROLES = (Role.INSULT, Role.SLIGHT, Role.HARM)


@dataclass(frozen=True)
class ToxicityModel:
    """Without arguments, the model has only the grammar's seed words."""

    insults: Sequence[str] = ()
    insult_stems: Sequence[str] = ()
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on), the ``n_clauses`` matched and the ``worst_clause``.

        A null or empty text matches nothing, and gets the score of any such text. Long texts are read whole. Of equally
        heavy clauses the first is shown. Rows are scored one by one, so repeats get equal results and an empty table
        gives none. Input columns with these names are replaced.
        """

        def score(texts: pa.Array) -> list:
            features, n_clauses, worst = self.measure(texts)
            scores = sigmoid(features @ np.array(self.coefficients))
            return [scores, (scores >= 0.5).astype(np.int32), n_clauses, worst]

        return annotate(
            docs,
            "score double, predicted int, n_clauses bigint, worst_clause string",
            score,
        )

    def measure(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Per text: the features that the coefficients apply to, the number of matched clauses and the heaviest one."""
        tokens = _tokenize(texts)
        roles = self._roles(tokens.distinct)[tokens.codes]
        edges = np.union1d(np.flatnonzero(roles == Role.STOP) + 1, tokens.bounds)
        triggers = np.flatnonzero(np.isin(roles, _TRIGGER_ROLES))
        clauses = np.unique(np.searchsorted(edges, triggers, side="right"))
        owners = np.searchsorted(tokens.bounds, edges[clauses - 1], side="right") - 1

        total = np.zeros(len(texts))
        heaviest = np.zeros(len(texts))
        n_clauses = np.zeros(len(texts), np.int64)
        worst: list[str | None] = [None] * len(texts)
        for owner, start, stop in zip(owners, edges[clauses - 1], edges[clauses]):
            weight = clause_automaton().weigh(roles[start:stop].tolist())
            total[owner] += weight
            n_clauses[owner] += weight > 0
            if weight > heaviest[owner]:
                heaviest[owner] = weight
                worst[owner] = " ".join(
                    tokens.distinct.take(tokens.codes[start:stop]).to_pylist()
                )
        per_hundred_tokens = 100 * total / (tokens.counts + 25)
        excess = np.clip(heaviest - BARE_INSULT, 0, 4)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(total), np.log1p(per_hundred_tokens), excess]
        )
        return features, n_clauses, worst

    def _roles(self, words: pa.Array) -> np.ndarray:
        def among(values: pa.Array, known: Sequence[str]) -> np.ndarray:
            return pc.is_in(values, pa.array(known, values.type)).to_numpy(
                zero_copy_only=False
            )

        roles = np.full(len(words), Role.OTHER, np.uint8)
        for role in _TRIGGER_ROLES:
            roles[
                pc.match_substring_regex(words, disguised_spellings(role)).to_numpy(
                    zero_copy_only=False
                )
            ] = role
        roles[among(words, self.insults)] = Role.INSULT
        for length in set(map(len, self.insult_stems)):
            roles[
                among(pc.utf8_slice_codeunits(words, 0, length), self.insult_stems)
            ] = Role.INSULT
        seeds = {
            word: role for role, listed in SEED_WORDS.items() for word in listed.split()
        }
        places = (
            pc.index_in(words, pa.array(list(seeds), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        seeded = np.where(
            places >= 0, np.array(list(seeds.values()), np.uint8)[places], roles
        )
        return np.where((seeded == Role.SLIGHT) & (roles == Role.INSULT), roles, seeded)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks as ``toxic`` or not, at most ``max_labels`` of them.

    Every word and stem with enough evidence becomes an insult. Copies and near copies share the weight of one document,
    so that the ordinary words of a much-copied toxic text do not pass for insults. Unless both labels occur, the model
    is the default one.
    """
    drawn = sample_labels(labels, "toxic", max_labels)
    labelled = docs.select("doc_id", sanitise_text()).join(F.broadcast(drawn), "doc_id")
    with short_lived_scratch():
        examples = _add_duplicate_weights(
            create_large_scratch_table(labelled, "labelled").rows
        )
        model = _learn_insults(examples)
        if model is None:
            return ToxicityModel()
        measured = annotate(
            examples,
            "features array<double>",
            lambda texts: [list(model.measure(texts)[0])],
        )
        # Most documents match nothing and so share their features, which leaves few rows to collect.
        rounded = F.transform("features", lambda value: F.round(value, 2)).alias(
            "features"
        )
        sample = sorted(measured.groupBy(rounded, "label").sum("weight").collect())
    signed = np.array(
        [np.multiply(features, 2 * label - 1) for features, label, _ in sample]
    )
    weights = np.array([weight for _, _, weight in sample], float)
    return replace(
        model,
        coefficients=fit_logistic(
            signed, weights, np.array(DEFAULT_COEFFICIENTS), 1.0
        ).tolist(),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The whole rows that the model does not predict to be toxic."""
    return (
        model.apply(docs.select(F.struct("*").alias("row"), "text"))
        .filter("predicted = 0")
        .select("row.*")
    )


def _tokenize(texts: pa.Array) -> Tokens:
    """Lower-case words and the marks that structure a clause. A line break stops one, unless lower case follows."""

    def split(chunks: pa.Array) -> pa.Array:
        chunks = pc.utf8_trim(
            pc.replace_substring(pc.utf8_lower(chunks), "’", "'"), "'"
        )
        spaced = pc.replace_substring_regex(
            chunks, rf"([{_CLAUSE_PUNCTUATION}])|[^\pL\pM\pN']", r" \1 "
        )
        return pc.ascii_split_whitespace(spaced)

    return Tokens.words(
        pc.replace_substring_regex(texts, r"\n(\P{Ll})", r" . \1")
    ).refined(split)


def _add_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight``: one over the most documents that share one of the text's few lowest shingle hashes."""

    def lowest(texts: pa.Array) -> list:
        hashes, bounds = shingle_sets(texts, 5)
        return [
            [
                own[:_N_MINHASH_KEYS]
                for own in np.split(hashes.view(np.int64), bounds[1:-1])
            ]
        ]

    keyed = materialize(
        annotate(examples, "keys array<bigint>", lowest).select("doc_id", "keys"),
        "copy-keys",
    )
    keys = attach_group_sizes(
        keyed.select("doc_id", F.explode_outer("keys").alias("key")), ["key"], "n"
    )
    # Decimal weights add up to the same sums in any order. There is one per labelled id, and those are bounded.
    weights = keys.groupBy("doc_id").agg(
        (1 / F.max("n")).cast("decimal(8, 7)").alias("weight")
    )
    return examples.join(F.broadcast(materialize(weights, "weights")), "doc_id")


def _count_weighted_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per word, the weight of the toxic and of the clean documents that hold it."""
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        pairs = np.sort(tokens.owners << 32 | tokens.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        weights = batch["weight"].to_numpy()
        toxic = batch["label"].to_numpy()
        by_label = {"toxic": weights * toxic, "clean": weights * (1 - toxic)}
        owners, words = np.divmod(pairs, 1 << 32)
        counts = {
            name: np.bincount(words, own[owners], len(tokens.distinct))
            for name, own in by_label.items()
        }
        yield pa.record_batch(
            {"word": tokens.distinct}
            | {name: own.astype(float) for name, own in counts.items()}
        )


def _learn_insults(examples: DataFrame) -> ToxicityModel | None:
    """A model with the words and stems that mark toxic documents, or ``None`` unless both kinds have words."""
    rows = examples.select("text", "label", F.col("weight").cast("double"))
    sums = [F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean")]
    words = (
        rows.mapInArrow(
            _count_weighted_documents, "word string, toxic double, clean double"
        )
        .groupBy("word")
        .agg(*sums)
    )
    words = create_large_scratch_table(words, "word-counts").rows
    n_toxic, n_clean = words.agg(*sums).first()
    if not n_toxic or not n_clean:
        return None
    share = n_toxic / (n_toxic + n_clean)

    def evidence(toxic, clean, log):
        """The log-likelihood ratio against the overall share, for columns and for numbers alike."""
        own_share = (toxic + 1e-9) / (toxic + clean + 2e-9)
        return toxic * log(own_share / share) + clean * log(
            (1 - own_share) / (1 - share)
        )

    def is_insult(toxic, clean, log):
        return (toxic * n_clean >= MIN_ODDS_RATIO * n_toxic * clean) & (
            evidence(toxic, clean, log) >= MIN_EVIDENCE
        )

    # A whole word is the stem that ends in a space.
    stems = (
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in STEM_LENGTHS
    )
    entries = words.withColumn(
        "stem", F.explode(F.array(F.concat("word", F.lit(" ")), *stems))
    ).dropna()
    counts = F.col("toxic"), F.col("clean"), F.log
    candidates = entries.groupBy("stem").agg(*sums).filter(is_insult(*counts))
    unexplained = {
        stem: np.array([toxic, clean])
        for stem, toxic, clean in sorted(candidates.collect())
    }

    # A stem must earn its place with the words that no longer entry covers.
    accepted = []
    for stem in sorted(unexplained, key=len, reverse=True):
        if is_insult(*unexplained[stem].clip(min=0), np.log):
            accepted.append(stem)
            for shorter in unexplained.keys() & {
                stem[:length] for length in STEM_LENGTHS if length < len(stem)
            }:
                unexplained[shorter] -= unexplained[stem]
    whole_words = sorted(stem[:-1] for stem in accepted if stem.endswith(" "))
    return ToxicityModel(
        whole_words, sorted(stem for stem in accepted if not stem.endswith(" "))
    )
