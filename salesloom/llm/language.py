"""Language identification by cross-parsing.

A text is read against a suffix automaton of each language's labelled text: a
phrase is the longest stretch that also occurs there, and the next one begins
where it ends. The language that needs the fewest phrases per character wins.
"""

from __future__ import annotations

import gc
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


def plain(text: str | None) -> str:
    """Lower-case letters with one space for whatever stands between them;
    empty if there is no letter."""
    out = re.sub(r"[\W\d_]+", " ", (text or "").lower()).strip()
    return out if any(map(str.isalpha, out)) else ""


def suffix_automaton(text: str) -> dict:
    """The automaton of all substrings of ``text``. A state maps a character to
    the next state; the first state is returned."""
    edges: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for ch in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and ch not in edges[at]:
            edges[at][ch] = new
            at = link[at]
        if at >= 0:
            near = edges[at][ch]
            if length[at] + 1 != length[near]:
                copy = len(edges)
                edges.append(edges[near].copy())
                length.append(length[at] + 1)
                link.append(link[near])
                while at >= 0 and edges[at].get(ch) == near:
                    edges[at][ch] = copy
                    at = link[at]
                link[near] = copy
                near = copy
            link[new] = near
        last = new
    for state in edges:
        for ch, to in state.items():
            state[ch] = edges[to]
    return edges[0]


def count_phrases(text: str, automaton: dict) -> int:
    """Greedy longest matches that ``text`` falls into; a character that the
    automaton lacks is a phrase of its own."""
    phrases, state = 0, automaton
    for ch in text:
        onward = state.get(ch)
        if onward is None:
            phrases += state is not automaton
            onward = automaton.get(ch)
            if onward is None:
                phrases += 1
                onward = automaton
        state = onward
    return phrases + (state is not automaton)


#: The automata that this process built last.
_built: dict[tuple[tuple[str, str], ...], list[tuple[str, dict]]] = {}


def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, dict]]:
    """An automaton per language. Those of other samples are let go first; their
    states refer to each other, so only the collector frees them."""
    if samples not in _built:
        _built.clear()
        gc.collect()
        _built[samples] = [(lang, suffix_automaton(text)) for lang, text in samples]
    return _built[samples]


def labelled_samples(
    docs: DataFrame, learn_from: Column, fit_rows: int, fit_chars: int,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> tuple[tuple[str, str], ...]:
    """Per language, the text its automaton is built from: the whole texts of
    ``fit_rows`` labelled rows at most, chosen by a hash among those whose text has
    no more than ``fit_chars`` characters."""
    order = Window.partitionBy("lang").orderBy("h", "text")
    rows = (
        docs.where(learn_from & F.col(lang_col).isNotNull() & (F.length(text_col) <= fit_chars) & F.col(text_col).rlike(r"\p{L}"))
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                F.xxhash64(id_col, text_col).alias("h"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= fit_rows)
        .orderBy("lang", "n").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(plain(row["text"]))
    return tuple((lang, " ".join(parts)) for lang, parts in texts.items())


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """struct<lang_pred, score> of a text, all of which is parsed."""
    def predict(text: str | None, automata: list[tuple[str, dict]]) -> tuple[str, float]:
        letters = plain(text)
        if not letters or not automata:
            return UNKNOWN, 0.0
        counts = sorted((count_phrases(letters, a), lang) for lang, a in automata)
        return counts[0][1], 1 - counts[0][0] / counts[1][0] if len(counts) > 1 else 1.0

    @F.arrow_udf("lang_pred string, score double")
    def predict_all(texts: pa.Array) -> pa.Array:
        automata = _automata(samples)
        found = [predict(text.as_py(), automata) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang_pred", "score"])

    # Parsed once, also where a filter reads the result before it is returned.
    return predict_all.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per input row: doc_id, lang_pred, score.

    ``lang_pred`` is ``und``, with score 0, for null texts and texts without a
    letter, and when ``samples`` is empty; of equally good languages the first
    by name wins. ``score`` is 0 when another language needs no more phrases
    and nears 1 as all others need many more.
    """
    return docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), samples).alias("found")).select(
        "doc_id", "found.*")
