"""Cases made up to break the corpus operators: clashing hashes, broken pages, very large groups of lines."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from aquifer.llm import line_templates, main_text, near_duplicates, pieces, texts, token_files
from aquifer.llm.labelled_pages import LAYOUTS, labelled_pages
from tests.llm.rows import documents


def _clashing_words(letters: str = "ab") -> tuple[str, str]:
    """A Thue-Morse word and its complement: any sum of powers modulo 2^64 is equal for both."""
    word = letters[0]
    for _ in range(11):
        word += word.translate(str.maketrans(letters, letters[::-1]))
    return word, word.translate(str.maketrans(letters, letters[::-1]))


def test_clashing_words_keep_their_own_ids(spark, scratch_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one, other = _clashing_words()
    rows = [(1, f"{one} {other} {one}"), (2, other)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in pieces.pieces_of(documents(spark, rows)).collect()}
    assert {i: list(r.piece_ids) for i, r in found.items()} == {i: library.encode(text) for i, text in rows}
    assert {i: r.text for i, r in found.items()} == dict(rows)

    path = os.path.join(folder, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(documents(spark, rows), file.read(), f"{scratch_dir}/files")
    tokenizer = Tokenizer.from_file(path)
    sizes = {r.doc_id: r.n_tokens for r in token_files.token_positions(spark, f"{scratch_dir}/files").collect()}
    assert sizes == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for i, text in rows}


def test_clashing_texts_are_no_copies(spark):
    one, other = _clashing_words()
    rows = [(1, one), (2, other), (3, " ".join(one)), (4, " ".join(other))]
    assert [r.kept for r in near_duplicates.near_duplicates(documents(spark, rows[:2])).collect()] == [True, True]
    data = np.frombuffer(" ".join([*one, *other]).encode(), np.uint8)
    words = texts.hash_words(data, np.array([0, len(data)]))
    runs = texts.hash_runs(words.hashes, np.array([0, len(one)]), np.array([len(one), 2 * len(one)]))
    assert runs[0] != runs[1]


@pytest.mark.parametrize("page", ["<a" * 100_000, "<p>x</p>" + "<a" * 100_000, "<a '" * 100_000, "<div>" * 50_000 + "</x>" * 50_000, "<!-- " * 100_000,
                                  "<script " * 100_000, "<p" + " class" * 100_000])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    main_text.parse(page)
    assert time.process_time() - start < 2


def test_comments_and_text_behind_the_last_tag():
    assert [n.text for n in main_text.parse("<p>one</p>two < 3 <!-- three") if n.text] == ["one", "two < 3"]
    assert [n.text for n in main_text.parse("<p>one</p><!-- <p>two</p> three") if n.text] == ["one"]
    assert [n.text for n in main_text.parse("<p>one</p><!-- <p>two</p> --> three") if n.text] == ["one", "three"]


def test_layouts_that_training_has_not_seen(monkeypatch):
    """Each layout is left out in turn; most articles are found all the same."""
    right = []
    for left_out in LAYOUTS:
        with monkeypatch.context() as patched:
            patched.setattr("aquifer.llm.labelled_pages.LAYOUTS", [layout for layout in LAYOUTS if layout is not left_out])
            model = main_text.fit(labelled_pages(4))
            patched.setattr("aquifer.llm.labelled_pages.LAYOUTS", [left_out])
            page = next(labelled_pages(1, seed=9))
        nodes = [node for node in main_text.parse(page) if node.text]
        wanted = {node.text for node in nodes if node.label}
        found = set(main_text.main_text(page, model).split("\n")) - {""}
        shared = sum(map(len, wanted & found))
        right.append(shared >= 0.8 * sum(map(len, wanted)) and shared >= 0.8 * sum(map(len, found)))
    assert sum(right) >= 7


def test_large_groups_of_lines_equal_a_comparison_with_all_templates():
    draw = random.Random(6)
    for words in (1, 3, 4, 5, 9, 16):
        leaf, templates = line_templates._Leaf(words), []
        for line in range(700):
            shape = bytes([1] * min(words, 3) + draw.choices(range(4), k=max(words - 3, 0)))
            agree = [sum(a == b for a, b in zip(shape, own)) for own, _ in templates]
            best = agree.index(max(agree)) if agree else None
            if best is not None and agree[best] / words >= line_templates.AGREEMENT:
                own, name = templates[best]
                templates[best] = [a if a == b else None for a, b in zip(own, shape)], name
                assert leaf.match(line, shape) == name
            else:
                templates.append((list(shape), line))
                assert leaf.match(line, shape) == line


def test_a_hundred_thousand_lines_of_one_leaf_take_seconds():
    shapes = np.random.default_rng(7).integers(0, 256, (100_000, 12), np.uint8)
    shapes[:, :3] = 7
    start = time.process_time()
    leaf = line_templates._Leaf(12)
    names = [leaf.match(k, shape.tobytes()) for k, shape in enumerate(shapes)]
    assert time.process_time() - start < 30 and len(set(names)) > 90_000


def test_only_leaves_with_several_lines_set_up_templates(monkeypatch):
    made = []

    class Counted(line_templates._Leaf):
        def __init__(self, words):
            made.append(words)
            super().__init__(words)

    monkeypatch.setattr(line_templates, "_Leaf", Counted)
    rows = [(leaf, leaf * 10, b"abcdefgh") for leaf in range(500)] + [(500, 1, b"abcdefgh"), (500, 2, b"abcdefgx"), (500, 3, b"abcuvwxy")]
    table = pa.table(dict(zip(["leaf", "line", "shape"], map(list, zip(*rows)))))
    found = pa.Table.from_batches(line_templates._match_templates(iter(table.to_batches(max_chunksize=501)))).to_pydict()
    assert found["template"] == [leaf * 10 for leaf in range(500)] + [1, 1, 3]
    assert made == [8]


def test_tiles_that_go_on_in_the_next_batch_stay_whole():
    draw = random.Random(9)
    rows = [(tile, 0, 0, k, " ".join(draw.choices("abcdef", k=5))) for tile, size in enumerate((1, 2, 9, 1, 4, 30, 2)) for k in range(size)]
    table = pa.table(dict(zip(["shared", "a", "b", "doc_id", "text"], map(list, zip(*rows)))))
    for size in (1, 4, 10, 100):
        found = []
        for part, starts in near_duplicates._whole_tiles(iter(table.to_batches(max_chunksize=size))):
            edges = [*starts.tolist(), part.num_rows]
            found += [part.slice(a, b - a).to_pylist() for a, b in zip(edges, edges[1:])]
        assert [len(tile) for tile in found] == [1, 2, 9, 1, 4, 30, 2]
        assert all(len({row["shared"] for row in tile}) == 1 for tile in found)
