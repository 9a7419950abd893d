"""Language identification by cross-parsing (Ziv and Merhav, "A Measure of Relative Entropy").

A text is greedily parsed into the longest phrases that occur in a language's reference text. Encoding
a phrase costs ``log2(length of the reference)`` bits, so the phrase count estimates the text's cross
entropy under that language. The language with the lowest cost is predicted. A suffix automaton built
from each reference finds these phrases with one table lookup per byte.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from tripstrata.llm.batches import (
    SPACE,
    map_texts,
    cache_per_worker,
    normalize_texts,
    utf8_bytes,
)

UNDETERMINED = "und"
_LETTER = r"\p{L}"
# Matches roughly one line of text, ending at a word boundary unless the script has no spaces.
_PASSAGE = r"(?s).{1,64}\S{0,16}"
# This byte never occurs in valid UTF-8, so it terminates a phrase in every language.
_END_OF_TEXT = 255
_LANE_BYTES = 256


def build_reference_texts(
    docs: DataFrame, *, sample_docs: int = 400, max_passages: int = 1000
) -> dict[str, str]:
    """Build a reference text for each ``lang`` from labelled rows that contain a letter.

    Samples about ``sample_docs`` documents per language by id hash, then concatenates at most
    ``max_passages`` distinct passages of up to 80 characters from anywhere in those documents.
    Duplicate documents and repeated lines therefore count once, and the result is deterministic.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("lang").agg(approx_count_distinct("doc_id")).collect()
    )
    if not doc_counts:
        return {}
    moduli = [
        lit(x)
        for lang, count in doc_counts.items()
        for x in (lang, max(1, count // sample_docs))
    ]
    sampled_df = labelled_df.filter(
        xxhash64("doc_id") % create_map(*moduli)[col("lang")] == 0
    )
    passage = explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("passage")
    passages = sampled_df.select("lang", passage).filter(col("passage").rlike(_LETTER))
    hash_col = xxhash64("passage")
    selected_df = passages.groupBy("lang", pmod(hash_col, max_passages)).agg(
        min_by("passage", hash_col)
    )
    references = defaultdict(list)
    for lang, _, text in sorted(selected_df.collect()):
        references[lang].append(text)
    return {lang: " ".join(texts) for lang, texts in references.items()}


def identify_language(docs: DataFrame, references: Mapping[str, str]) -> DataFrame:
    """Classify each full text, adding ``lang_pred`` and its normalized likelihood ``score``.

    Case, digits and punctuation are ignored. A text that is null or has no letters gets ``und`` with a
    score of 0, as does every text if there are no references. Ties are broken alphabetically.
    The automata use about 250 bytes of memory per reference byte on each worker.
    """
    if not references:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    langs = sorted(references)
    symbols = [
        _encode_texts(pa.array([references[lang]], pa.large_string()))[0][:-1]
        for lang in langs
    ]
    bits_per_phrase = np.array([math.log2(len(reference) + 1) for reference in symbols])
    get_automata = cache_per_worker(
        docs.sparkSession, lambda: [build_phrase_automaton(x) for x in symbols]
    )

    def predict_language(texts: pa.LargeStringArray) -> pa.StructArray:
        data, starts = _encode_texts(texts)
        phrase_counts = [
            count_phrases(data, starts, *automaton) for automaton in get_automata()
        ]
        bits = np.column_stack(phrase_counts) * bits_per_phrase
        scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        predicted_langs = pa.array(langs).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang", "score"]
        )

    prediction = map_texts(predict_language, "struct<lang: string, score: double>")
    has_letter = col("text").rlike(_LETTER)
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def _encode_texts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one byte array, plus each text's start offset.

    Each text is encoded as its words, surrounded by single spaces, followed by an end-of-text marker.
    """
    data, offsets = utf8_bytes(normalize_texts(texts, digits=False))
    separators = np.tile(np.array([SPACE, _END_OF_TEXT, SPACE], np.uint8), len(offsets))
    data = np.insert(data, np.repeat(offsets, 3), separators)[2:-1]
    data = data[np.append(True, (data[1:] != SPACE) | (data[:-1] != SPACE))]
    return data, np.append(0, np.flatnonzero(data == _END_OF_TEXT)[:-1] + 1)


def _build_suffix_automaton(reference: list[int]) -> list[dict[int, int]]:
    """Return the per-state transitions of the reference's suffix automaton, with initial state 0."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def build_phrase_automaton(reference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix automaton's transitions as ``table[state, symbol]`` and a byte-to-symbol lookup.

    A missing transition starts a new phrase by entering the state whose index equals the symbol.
    No other transition leads to those states. Symbol 0 represents all bytes absent from the reference.
    """
    alphabet = np.flatnonzero(np.bincount(reference))
    n_symbols = len(alphabet) + 1
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[alphabet] = np.arange(1, n_symbols)
    transitions = _build_suffix_automaton(byte_to_symbol[reference].tolist())
    rows = [
        {},
        *(transitions[transitions[0][symbol]] for symbol in range(1, n_symbols)),
        *transitions,
    ]
    table = np.tile(np.arange(n_symbols, dtype=np.int32), (len(rows), 1))
    for state, row in enumerate(rows):
        for symbol, target in row.items():
            table[state, symbol] = n_symbols + target
    return table, byte_to_symbol


def count_phrases(
    data: np.ndarray, starts: np.ndarray, table: np.ndarray, byte_to_symbol: np.ndarray
) -> np.ndarray:
    """Count the phrases in each text's greedy parse. Texts are separated by an out-of-alphabet byte.

    For vectorization, the bytes are split into short lanes that run in lockstep, each assuming it
    starts a new phrase. Each lane is then rerun from the previous lane's actual final state until it
    converges with its earlier states. This takes a few steps and exactly matches a sequential scan.
    """
    n_symbols = table.shape[1]
    flat_table = table.ravel()
    padded = np.pad(byte_to_symbol.take(data), (0, -len(data) % _LANE_BYTES))
    symbols = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
    states = np.empty(symbols.shape, np.int32)
    state = np.zeros(symbols.shape[1], np.int32)
    for step in range(_LANE_BYTES):
        states[step] = state = flat_table.take(state * n_symbols + symbols[step])

    lanes = np.arange(1, symbols.shape[1])
    while len(lanes):
        state = states[-1, lanes - 1]
        for step in range(_LANE_BYTES):
            state = flat_table.take(state * n_symbols + symbols[step, lanes])
            changed = state != states[step, lanes]
            lanes, state = lanes[changed], state[changed]
            if not len(lanes):
                break
            states[step, lanes] = state
        lanes = lanes[lanes + 1 < symbols.shape[1]] + 1
    is_phrase_start = (states < n_symbols).T.ravel()[: len(data)]
    return np.add.reduceat(is_phrase_start, starts, dtype=np.int64)
