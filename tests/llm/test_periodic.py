"""Runs of repeated units against a search of every period at every place."""

import random

import numpy as np
import pytest

from humus.llm import periodic

SCHEMA = "doc_id long, text string, row string, runs int"


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length, first = i - start + period, start
                start = None
                if length >= max(6, 4 * period) and not any(
                        words[first + p: first + length] == words[first: first + length - p] for p in range(1, period)):
                    found.append((first, length, period))
    return sorted(found)


def text_with_runs(draw):
    """Made-up words in which units of up to 20 words are repeated."""
    words = []
    for _ in range(draw.randint(0, 6)):
        unit = [f"w{draw.randint(0, draw.choice([1, 3, 50]))}" for _ in range(draw.randint(1, 20))]
        words += (unit * draw.randint(1, 12))[: draw.randint(1, 200)]
    return words


@pytest.mark.parametrize("tile", [32, periodic.TILE])
def test_runs_equal_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic, "TILE", tile)
    texts = {k: text_with_runs(random.Random(k)) for k in range(150)}
    texts |= {900: ["a"] * 5, 901: ["a"] * 6, 902: ["a", "b"] * 4, 903: ["a", "b", "a", "b", "a", "b", "a"],
              904: [str(bin(i).count("1") % 2) for i in range(5000)]}
    rows = [(k, "\n ".join(words), "x", 1) for k, words in texts.items()]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, " \t", None, None), (None, "b " * 9, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Tiles are cut inside this process, so that the changed length holds; Spark brings the fragments together.
    pieces = []
    for k, words in texts.items():
        (found,) = periodic.word_hashes(periodic.pa.array([" ".join(words)]))
        pieces += [(k, *map(int, x[1:])) for x in periodic.fragments(found.hashes, found.rows)]
    stitched = periodic.stitch(spark.createDataFrame(pieces, "row long, start long, stop long, period long")).collect()
    wanted = {k: plain_runs(words) for k, words in texts.items()}
    assert {r.row: [tuple(x) for x in r.runs] for r in stitched} == {k: v for k, v in wanted.items() if v}

    got = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for k, words in texts.items():
        kept = np.ones(len(words), bool)
        for start, length, period in wanted[k]:
            kept[start + period: start + length] = False
        assert [tuple(x) for x in got[k].runs] == wanted[k] and got[k].n_words == len(words)
        assert got[k].text == " ".join(np.array(words, object)[kept])
    assert got[1000].text == got[1001].text == got[1002].text == "" and got[1000].runs == [] and got[None].text == "b"


def test_runs_of_one_letter_end_with_their_text(spark):
    texts = [" ".join(chr(33 + k % 94) * 9) for k in range(94 * 4)]
    (found,) = periodic.word_hashes(periodic.pa.array(texts))
    assert periodic.fragments(found.hashes, found.rows).tolist() == [[k, 0, 8, 1] for k in range(len(texts))]
    docs = spark.createDataFrame([(k, "a " * 9) for k in range(300)], "doc_id long, text string").coalesce(1)
    assert {(r.text, *r.runs[0]) for r in periodic.collapse_runs(docs).collect()} == {("a", 0, 9, 1)}


def test_no_runs_in_an_empty_table(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
