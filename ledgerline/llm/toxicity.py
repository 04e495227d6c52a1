"""Toxicity scores by weak supervision.

Hand labels are few, so many simple voters stand in for them: each lexicon and
each pattern votes toxic, clean or not at all on a text.  One lexicon is
learned: word beginnings that are far more frequent in texts labelled toxic
than in others, which covers languages and coinages the written lists miss.  A
generative label model with one hidden class explains how often each
combination of votes occurs in the corpus.  It estimates every voter's accuracy
by expectation maximisation, and the correlation between voters that the class
leaves unexplained; voters that say the same thing share their weight.  The
resulting posterior labels train a linear classifier on the words and patterns
of the text.

Only counts of vote combinations, the learned word beginnings and features of a
bounded sample of labelled documents reach the driver.  Scoring reads each whole
text once, in place.

Defined results: null and empty texts have no signal and score low; repeated
rows score alike; without any label the learned lexicon is empty, the toxic
share is estimated from votes, and the sample has the texts of least hash; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

#: words that insult or threaten, by what they say of the person
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin dimwit halfwit fool foolish dumm trottel idiota estúpido imbécile stupide",
    "worth": "worthless useless loser losers pathetic failure nobody wertlos versager inútil patético minable",
    "dehumanising": "scum trash vermin garbage filth parasite parasites subhuman abschaum ungeziefer escoria basura ordure vermine",
    "ridicule": "clown clowns laughingstock buffoon freak freaks payaso bouffon witzfigur",
    "disgust": "disgusting revolting repulsive nasty ekelhaft asqueroso dégoûtant",
    "threat": "kill murder strangle stab slaughter umbringen matar tuer",
    "profanity": "damn bastard bastards crap bullshit asshole scheisse mierda merde",
}
_TERMS = {word: kind for kind, words in LEXICONS.items() for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+")
#: features beside one for each term
_PATTERNS = [
    *(f"{n} {kind} words" for kind in ("listed", "learned") for n in ("1", "2", "4")),
    *(f"{kind} words, 1 in 100" for kind in ("listed", "learned")),
    "two lexicons", "capitals",
]
FEATURES = [*sorted(_TERMS), *_PATTERNS]
VOTERS = [
    *LEXICONS, "several listed", "dense listed", "dense learned", "many dense learned", "hardly any", "hardly any in a long text"
]
_INDEX = {name: i for i, name in enumerate(FEATURES)}
#: lengths of the word beginnings that are learned
_LENGTHS = range(4, 9)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Reader:
    """Votes and features of texts, given the learned word beginnings."""

    def __init__(self, learned: Iterable[str] = ()) -> None:
        self.learned = frozenset(learned)
        self._heads = {p[: _LENGTHS[0]] for p in self.learned}

    def _signals(self, text: str | None) -> tuple[Counter, int, int]:
        """Listed terms found, and the numbers of learned words and of all words."""
        words = _words(text)
        heads, learned, first = self._heads, self.learned, _LENGTHS[0]
        near = [w for w in words if w[:first] in heads]
        found = sum(any(w[:n] in learned for n in _LENGTHS) for w in near)
        return Counter(w for w in words if w in _TERMS), found, len(words)

    def read(self, text: str | None) -> tuple[list[int], dict[int, float]]:
        """Each voter's vote (1 toxic, -1 clean, 0 none), and sparse features by their place in ``FEATURES``."""
        terms, learned, n_words = self._signals(text)
        listed, kinds = terms.total(), {_TERMS[t] for t in terms}
        # a learned beginning is common enough to occur by chance: only several in a short stretch count
        dense = [listed * 100 >= max(n_words, 1), learned >= 2 and learned * 100 >= n_words]
        silent = not listed and not dense[1]
        votes = [
            *[int(kind in kinds) for kind in LEXICONS],
            int(listed >= 2), int(dense[0]), int(dense[1]), int(dense[1] and learned >= 4),
            -int(silent), -int(silent and n_words >= 100),
        ]
        held = [*[n >= k for n in (listed, learned) for k in (1, 2, 4)], *dense, len(kinds) >= 2, n_words > 5 and (text or "").isupper()]
        return votes, {_INDEX[t]: 1.0 for t in terms} | {_INDEX[p]: 1.0 for p, h in zip(_PATTERNS, held) if h}


def learn_beginnings(sample: DataFrame, min_texts: int = 3, min_ratio: float = 5.0, min_evidence: float = 20.0) -> list[str]:
    """Word beginnings typical of toxic texts in ``sample`` (text, toxic).

    They occur in at least ``min_texts`` toxic texts, ``min_ratio`` times as often
    as in others, with a likelihood ratio of at least ``min_evidence``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({w[:n] for w in set(_words(text)) for n in _LENGTHS if len(w) >= n} | {""})
        for keys in batched(seen[0].keys() | seen[1].keys(), 50_000):
            begin = pd.Series(keys, dtype=object)
            yield pd.DataFrame({"begin": begin, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    counts = sample.mapInPandas(count, "begin string, clean long, toxic long").groupBy("begin").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    found = counts.where((F.col("toxic") >= min_texts) & ((F.col("begin") == "") | (F.col("toxic") * min_ratio > F.col("clean")))).toPandas()
    totals = found[found["begin"] == ""]
    if totals.empty or not totals["clean"].iloc[0]:
        return []
    n_clean, n_toxic = float(totals["clean"].iloc[0]), float(totals["toxic"].iloc[0])
    found = found[found["begin"] != ""]
    a, b = found["toxic"].to_numpy(dtype=float), found["clean"].to_numpy(dtype=float)
    p = (a + b) / (n_toxic + n_clean)
    part = lambda x, expected: np.where(x > 0, x * np.log(np.maximum(x, 1e-9) / np.maximum(expected, 1e-9)), 0)
    evidence = 2 * (
        part(a, n_toxic * p) + part(n_toxic - a, n_toxic * (1 - p)) + part(b, n_clean * p) + part(n_clean - b, n_clean * (1 - p))
    )
    typical = (a / n_toxic > min_ratio * (b + 0.5) / n_clean) & (evidence >= min_evidence)
    return sorted(found["begin"][typical])


class LabelModel:
    """One hidden class behind the votes, with each voter's behaviour per class and a weight against double counting."""

    def fit(
        self, votes: np.ndarray, counts: np.ndarray, share: float | None = None, belief: np.ndarray | None = None, rounds: int = 100
    ) -> LabelModel:
        """``votes``: a row for each combination; ``share``: the toxic share where it is known; ``belief``: first guesses."""
        weight = counts / counts.sum()
        belief = np.where((votes > 0).sum(axis=1) >= 2, 0.9, 0.05) if belief is None else belief
        self.share = share if share is not None else float(weight @ belief)
        self.weights = np.ones(votes.shape[1])
        for _ in range(rounds):
            self._chances(votes, weight, belief)
            self.weights = 1 / self._overlap(votes, weight, belief)
            new = self.posterior(votes)
            if share is None:
                self.share = float(np.clip(weight @ new, 1e-4, 0.5))
            done, belief = np.abs(new - belief).max() < 1e-6, new
            if done:
                break
        return self

    def _chances(self, votes: np.ndarray, weight: np.ndarray, belief: np.ndarray) -> None:
        """Chance of each vote of each voter, given the class."""
        sides = np.stack([weight * (1 - belief), weight * belief])
        cast = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
        self.chances = (np.einsum("cn,vnj->cvj", sides, cast) + 1e-4) / (sides.sum(axis=1)[:, None, None] + 3e-4)

    def _overlap(self, votes: np.ndarray, weight: np.ndarray, belief: np.ndarray) -> np.ndarray:
        """How many voters each one stands for: 1 plus its correlations with others within a class."""
        total = np.zeros((votes.shape[1], votes.shape[1]))
        for side in (weight * (1 - belief), weight * belief):
            side = side / max(side.sum(), 1e-12)
            off = votes - side @ votes
            spread = (off * side[:, None]).T @ off
            scale = np.sqrt(np.diag(spread)) + 1e-6
            total += np.abs(spread / np.outer(scale, scale)) / 2
        np.fill_diagonal(total, 1)
        self.correlations = total
        return total.sum(axis=1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of the toxic class for each row of votes."""
        ratio = np.log(self.chances[1] / self.chances[0])
        evidence = np.take_along_axis(ratio, votes + 1, axis=0) @ self.weights
        return 1 / (1 + np.exp(-np.clip(evidence + np.log(self.share / (1 - self.share)), -30, 30)))


def fit_linear(rows: list[dict[int, float]], targets: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the intercept."""
    x = np.zeros((len(rows), len(FEATURES) + 1))
    x[:, -1] = 1
    for i, row in enumerate(rows):
        x[i, list(row)] = list(row.values())
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - targets) / len(x) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 10_000
) -> tuple[Reader, np.ndarray]:
    """Reader and classifier weights from the votes on all ``docs`` and at most ``sample`` labelled ones.

    ``labels`` has the id and ``toxic``; the sample has the least hashes of the id, so reruns agree.
    """
    known = labels.where("toxic is not null").select(F.col(id_col).alias("__id"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    known = known.dropDuplicates(["__id"]).orderBy(F.xxhash64("__id"), "__id").limit(sample)
    text = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    labelled = stage(text.join(F.broadcast(known), "__id").select("text", "toxic"), "labelled-texts")
    reader = Reader(learn_beginnings(labelled))

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            seen.update(",".join(map(str, reader.read(t)[0])) for t in batch["text"])
        yield pd.DataFrame(seen.items(), columns=["votes", "n"])

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [reader.read(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"votes": [",".join(map(str, v)) for v, _ in read], "at": [list(f) for _, f in read], "toxic": batch["toxic"]}
            )

    combinations = text.select("text").mapInPandas(votes, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    if combinations.empty:
        return reader, np.zeros(len(FEATURES) + 1)
    rows = labelled.mapInPandas(examples, "votes string, at array<int>, toxic int").toPandas()
    table = np.array([[int(v) for v in row.split(",")] for row in combinations["votes"]])
    share = belief = None
    if len(rows):
        share = float(np.clip(rows["toxic"].mean(), 1e-3, 0.5))
        by_votes = rows.groupby("votes")["toxic"].agg(["sum", "size"]).reindex(combinations["votes"], fill_value=0)
        belief = ((by_votes["sum"] + share) / (by_votes["size"] + 1)).to_numpy()
    model = LabelModel().fit(table, combinations["n"].to_numpy(dtype=float), share, belief)
    if rows.empty:
        rows = text.select("text", F.lit(0).alias("toxic")).orderBy(F.xxhash64("text"), "text").limit(sample).mapInPandas(
            examples, "votes string, at array<int>, toxic int"
        ).toPandas()
    posterior = dict(zip(combinations["votes"], model.posterior(table)))
    targets = np.array([posterior[v] for v in rows["votes"]])
    return reader, fit_linear([dict.fromkeys(at, 1.0) for at in rows["at"]], targets)


def score(docs: DataFrame, reader: Reader, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher is more toxic) of every document."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.array([sum(weights[i] * v for i, v in reader.read(t)[1].items()) for t in batch["text"]], dtype=float)
            yield pd.DataFrame({"id": batch["id"], "score": 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))})

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInPandas(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
