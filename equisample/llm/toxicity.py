"""Toxicity by a weighted finite-state pattern grammar.

Small transducers read a clause word by word: one for insults, one for threats,
one for whom the clause addresses, one for negation and one for reported speech.
Composed, they turn a clause into the heat of its insults and threats and the setting
reached at its end, so that "you are not an idiot" and "she called him an idiot" differ from
"you idiot". The insults (words and word beginnings) and the weight of each setting
are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.llm.tables import cut

#: Labelled texts that the grammar is learned from, and the most insults it holds.
SAMPLE, LEXICON = 20_000, 4096

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")

#: Function words of English, German, French and Spanish that set the scene of a clause.
TARGETS = "you your yourself he him she her they them du dich dir ihr euch sie er tu toi te vous lui ils tú ti usted ustedes él ella ellos"
NEGATIONS = "not no never neither nor nicht kein keine nie ne pas jamais aucun nunca ningún tampoco"
REPORTS = "said says called calls wrote quote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt destroy beat burn töten schlagen zerstören tuer frapper détruire matar golpear destruir"

NOTHING, END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(7)
CLASS_OF = {w: c for c, ws in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in ws.split()}

#: Each transducer as the word classes that switch it on for the rest of the clause.
SWITCHES = {"targeted": {TARGET}, "negated": {NEGATION}, "reported": {REPORT}}
SETTINGS = list(product((False, True), repeat=len(SWITCHES)))


def compose() -> np.ndarray:
    """State and word class to the next state, for all switches at once; the end of a clause resets them."""
    table = np.zeros((len(SETTINGS), INSULT + 1), dtype=np.int64)
    for s, state in enumerate(SETTINGS):
        for c in range(INSULT + 1):
            after = tuple(on or c in switch for on, switch in zip(state, SWITCHES.values()))
            table[s, c] = 0 if c == END else SETTINGS.index(after)
    return table


def patterns(word: str) -> list[str]:
    """A word and its beginnings of three letters and more, marked by an asterisk."""
    return [word, *(word[:n] + "*" for n in range(3, min(len(word), 10)))]


class Grammar(dict):
    """Remembers the class of each word it has read: 0 to 5, or ``INSULT`` and above by heat."""

    LEVELS = 200

    def __init__(self, heat: dict[str, float], most: int = 400_000):
        super().__init__()
        self.heat, self.table, self.most = heat, compose(), most

    def __reduce__(self):
        return Grammar, (self.heat, self.most)

    def __missing__(self, token: str) -> int:
        if token in ".!?;\n":
            found = END
        else:
            heat = max((self.heat.get(p, 0.0) for p in patterns(token)), default=0.0)
            found = INSULT + min(self.LEVELS, round(20 * heat)) if heat > 0 else CLASS_OF.get(token, NOTHING)
        if len(self) >= self.most:
            self.clear()
        self[token] = found
        return found

    def features(self, text: str) -> list[float]:
        """What the grammar makes of a text: its heat by setting, its two hottest words, their number and its length."""
        classes = np.frombuffer(bytes(map(self.__getitem__, TOKEN.findall(text.lower()))), dtype=np.uint8)
        heat, out = [0.0] * len(SETTINGS), []
        hot = classes >= THREAT
        if hot.any():
            clause = np.cumsum(classes == END)
            marked = np.isin(clause, clause[hot]) & (classes > 0)
            state = last = 0
            total = 0.0  # of the clause; what stands behind its hot words counts for them too
            for c, at in zip(classes[marked].tolist(), clause[marked].tolist()):
                if at != last:
                    heat[state] += total
                    state, last, total = 0, at, 0.0
                state = int(self.table[state, min(c, INSULT)])
                if c >= INSULT:
                    total += (c - INSULT) / 20
                    out.append((c - INSULT) / 20)
                elif c == THREAT:
                    total += 0.5
            heat[state] += total
        top = sorted(out, reverse=True)[:2] + [0.0, 0.0]
        size = math.log1p(len(classes))
        return [*map(math.log1p, heat), top[0], top[1], math.log1p(len(out)), math.log1p(sum(out)), size, math.log1p(len(out)) * size]


def _counts(texts: DataFrame) -> DataFrame:
    """pattern, toxic, all: in how many texts each pattern stands; each task adds up its own."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, y in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found = {p for w in set(TOKEN.findall((text.as_py() or "").lower())) if w.isalpha() for p in patterns(w)}
                every.update(found)
                if y:
                    toxic.update(found)
        # What never stands in a toxic text of this task still counts where it does elsewhere.
        yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.string()), pa.array([toxic[p] for p in every], pa.int64()),
                                          pa.array(list(every.values()), pa.int64())], ["pattern", "toxic", "n"])

    return (texts.select("text", "toxic").mapInArrow(run, "pattern string, toxic long, n long")
            .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    x = np.concatenate((x, np.ones((len(x), 1))), axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(texts: DataFrame) -> tuple[Grammar, np.ndarray]:
    """The grammar and the weights of its features, from texts with a column toxic.

    Insults and weights come from two halves of the texts, so that a word which is
    hot by chance earns no trust.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    rate = texts.where(half).agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < rate < 1:
        return Grammar({}), np.array([0.0] * (len(SETTINGS) + 6) + [-5.0])
    odds = F.log((F.col("toxic") + 3 * rate) / (F.col("n") - F.col("toxic") + 3 * (1 - rate))) - math.log(rate / (1 - rate))
    best = (_counts(texts.where(half)).where("toxic >= 3").withColumn("heat", odds).where("heat > 1.5")
            .orderBy(F.desc("heat"), "pattern").limit(LEXICON).collect())
    grammar = Grammar({r["pattern"]: r["heat"] for r in best})
    rows = texts.where(~half).select(features(grammar).alias("x"), "toxic").toPandas()  # at most SAMPLE rows
    if rows["toxic"].nunique() < 2:
        return grammar, np.array([0.0] * (len(SETTINGS) + 6) + [-5.0])
    return grammar, fit_logistic(np.stack(rows["x"].to_numpy()), rows["toxic"].to_numpy(float))


def features(grammar: Grammar) -> Column:
    @F.arrow_udf("array<double>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return read("text")


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """How likely each text is to be marked toxic.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1). Rows that
    meet the condition ``held_out`` on doc_id are never learned from. Of the others, at most
    ``SAMPLE`` labelled texts are used. A null text counts as empty. Without labels
    of both kinds, all scores are low.

    Returns doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5 on).
    """
    sample = (labels.where("toxic is not null").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    texts = cut(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))  # SAMPLE rows at most
    grammar, weights = learn(texts.repartition(16, "doc_id"))

    @F.arrow_udf("double")
    def score(read: pa.Array) -> pa.Array:
        x = np.array([grammar.features(t.as_py() or "") for t in read]).reshape(len(read), -1)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
