"""Tell a text's language by cross-parsing it against labelled samples.

For each language a suffix automaton holds every substring of a sample text.
A new text is cut, from left to right, into the longest phrases that occur in
the sample.  The better the sample's language fits, the longer and fewer the
phrases: the language that needs the fewest phrases per symbol wins.

Texts are parsed in windows of equal width, many windows side by side, so one
step of numpy moves thousands of parses forward at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.samples import sample_per_label
from tillhouse.llm.texts import map_texts

UNKNOWN = "und"
SYMBOLS = 64  # columns of a transition table: gap, other letter, padding, frequent letters
GAP, OTHER, PAD, FIRST_LETTER = 0, 1, 2, 3
WINDOW = 256
MEASURED = 5  # one in so many sampled texts is not learned from but shows how well the others fit
LEAST_LETTERS = 1.5  # letters per phrase that a text needs at least, for languages with too few texts to measure


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` maps a code point to its symbol; ``tables`` has one automaton per language.

    A text with fewer letters per phrase than ``least_letters`` is not in that language.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    tables: tuple[np.ndarray, ...]
    least_letters: tuple[float, ...] = ()


def symbol_codes(samples: list[str]) -> np.ndarray:
    """Number the most frequent letters of the samples, upper and lower case alike."""
    counts: dict[str, int] = {}
    for text in samples:
        for c in text.lower():
            if c.isalpha():
                counts[c] = counts.get(c, 0) + 1
    known = sorted(counts, key=lambda c: (-counts[c], c))[:SYMBOLS - FIRST_LETTER]
    number = {c: FIRST_LETTER + i for i, c in enumerate(known)}
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            codes[point] = number.get(c.lower(), OTHER)
    return codes


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    """Symbols of a text; every run of non-letters becomes one gap."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = codes[points]
    keep = symbols != GAP
    keep[1:] |= symbols[:-1] != GAP
    return symbols[keep]


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transition table of all substrings of ``symbols``.

    An entry is ``2 * (row offset of the next state) + ended``.  ``ended`` is 1
    where the phrase can't be extended: the next one then starts with the symbol.
    """
    edges: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        state = last
        while state >= 0 and c not in edges[state]:
            edges[state][c] = new
            state = links[state]
        if state >= 0:
            target = edges[state][c]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                while state >= 0 and edges[state].get(c) == target:
                    edges[state][c] = copy
                    state = links[state]
                links[target] = links[new] = copy
        last = new
    # A symbol that the sample lacks is a phrase by itself, and so has a state.
    lone = len(edges)
    edges.append({})
    restart = np.full(SYMBOLS, 2 * SYMBOLS * lone + 1, np.int32)
    for c, target in edges[0].items():
        restart[c] = 2 * SYMBOLS * target + 1
    table = np.tile(restart, (len(edges), 1))
    table[0] = 2 * SYMBOLS * lone  # at the start no phrase ends
    for state, known in enumerate(edges):
        for c, target in known.items():
            table[state, c] = 2 * SYMBOLS * target
    table[:, PAD] = 2 * SYMBOLS * np.arange(len(edges))
    return table.ravel()


def count_phrases(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text, and its phrases under each language (texts × languages)."""
    coded = [encode(t or "", model.codes) for t in texts]
    sizes = np.array([len(c) for c in coded])
    letters = np.array([int(np.count_nonzero(c != GAP)) for c in coded])
    owners = np.repeat(np.arange(len(texts)), -(-sizes // WINDOW))
    phrases = np.zeros((len(texts), len(model.languages)), np.int64)
    if not len(owners):
        return letters, phrases
    flat = np.concatenate([np.append(c, np.full(-len(c) % WINDOW, PAD, np.uint8)) for c in coded])
    steps = np.ascontiguousarray(flat.reshape(-1, WINDOW).T)
    for k, table in enumerate(model.tables):
        state = np.zeros(len(owners), np.int32)
        ended = np.zeros(len(owners), np.int32)
        for symbols in steps:
            step = table.take(state + symbols)
            ended += step & 1
            state = step >> 1
        np.add.at(phrases[:, k], owners, ended + 1)
    return letters, phrases


def predict(texts: list[str | None], model: LanguageModel, sharpness: float = 12.0) -> list[list]:
    """Language, confidence and letters per phrase of each text.

    The confidence compares the phrase counts: each language weighs
    ``phrases ** -sharpness``.  A text without letters is ``und`` with 0.  Text
    that fits none of the languages has little more than one letter per phrase.
    """
    letters, phrases = count_phrases(texts, model)
    if not model.languages:
        return [[UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)]
    logs = -sharpness * np.log(phrases + 1.0)
    weights = np.exp(logs - logs.max(axis=1, keepdims=True))
    best = weights.argmax(axis=1)
    scores = weights.max(axis=1) / weights.sum(axis=1)
    return [[model.languages[b] if n else UNKNOWN for b, n in zip(best, letters)],
            [float(s) if n else 0.0 for s, n in zip(scores, letters)],
            (letters / np.maximum(phrases.min(axis=1), 1)).tolist()]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        docs_per_language: int = 200, chars_per_doc: int = 200) -> LanguageModel:
    """Learn from a bounded sample of each label: by hash of id and text, a stretch of each text.

    ``docs_per_language * chars_per_doc`` bounds what reaches the driver for a
    label.  Rows with a null label or text are skipped; without any others the model
    knows no language and calls every text ``und``.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    stretches = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                              F.substring(text_col, 1, chars_per_doc).alias("text"))
    rows = sample_per_label(stretches, ["id", "text"], "lang", docs_per_language * MEASURED // (MEASURED - 1)).select(
        F.col("label").alias("lang"), "text", (F.col("place") % MEASURED == 0).alias("measured")).collect()
    samples: dict[str, list[str]] = {}
    others: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.text)):
        (others if row.measured else samples).setdefault(row.lang, []).append(row.text)
    if not samples:
        return LanguageModel((), symbol_codes([]), ())
    samples = {lang: list(dict.fromkeys(texts)) for lang, texts in samples.items()}
    joined = {lang: " ".join(texts) for lang, texts in samples.items()}
    # Equal sample lengths: a longer sample would win by its size alone.
    shortest = max(2000, min(len(t) for t in joined.values()))
    codes = symbol_codes(list(joined.values()))
    model = LanguageModel(tuple(joined), codes, tuple(
        suffix_automaton(encode(t[:shortest], codes)) for t in joined.values()))
    return replace(model, least_letters=tuple(
        least_letters([t for t in others.get(lang, []) if t not in samples[lang]], k, model)
        for k, lang in enumerate(joined)))


def least_letters(texts: list[str], language: int, model: LanguageModel) -> float:
    """Two fifths of the letters per phrase that three quarters of a language's own texts reach."""
    letters, phrases = count_phrases(texts, model)
    fits = (letters / np.maximum(phrases[:, language], 1))[letters > 0]
    return max(LEAST_LETTERS, 0.4 * float(np.quantile(fits, 0.25))) if len(fits) else LEAST_LETTERS


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, ``lang_pred``, ``score`` and ``phrase_letters`` of every row, from whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text_col, "lang_pred string, score double, phrase_letters double",
                     lambda texts: predict(texts, shared.value))


def is_held_out(id_col: Column) -> Column:
    """The quarter of documents that the model never learns from."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2


def run_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of their labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    found = identify(docs, fit(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_letters")
