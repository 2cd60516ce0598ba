"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from aquifer.llm import (
    decontamination, line_templates, main_text, near_duplicates, personal_data, pieces, quality, quotations, token_files, toxicity,
)
from aquifer.llm.labelled_pages import labelled_pages
from tests.llm.rows import WORDS, documents, prose


def _edited(draw: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for at in draw.sample(range(len(words)), edits):
        words[at] = draw.choice(WORDS) + "x"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)  # so that large groups span several blocks
    draw = random.Random(4)
    base = [prose(draw, 80) for _ in range(6)]
    texts = [_edited(draw, text, draw.choice([0, 1, 2, 3, 5])) for text in base for _ in range(12)] + [prose(draw, 60) for _ in range(20)]
    chain = [prose(draw, 80)]
    for _ in range(40):  # neighbours are linked, the ends have nothing in common
        chain.append(_edited(draw, chain[-1], 2))
    texts += chain
    draw.shuffle(texts)
    rows = list(enumerate(texts)) + [(900, "two words"), (901, "Two  WORDS"), (902, "two other")]
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} for i, t in rows for w in [t.lower().split()]}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    found = near_duplicates.near_duplicates(documents(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    draw = random.Random(2)
    odd = ["", "  two  spaces ", "\n\n a\tb\r\n", "don't (x)  [y]", "漢字 é 🎉", " " * 45 + "end", "if x:\n        return 1\n"]
    texts = odd + ["".join(draw.choice("ab the in er\n  ing(1é") for _ in range(80)) for _ in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in pieces.pieces_of(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert (found[i].piece_ids, found[i].text) == (library.encode(text), text)


def test_unigram_pieces_have_the_best_total_score():
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece, score in {"\u2581": -3, "a": -3, "b": -3, "ab": -4, "\u2581a": -4, "ba": -2.5, "bab": -7, "\u2581ab": -6.5}.items():
        model.pieces.add(piece=piece, score=score, type=1)
    loaded = pieces.PieceModel(model.SerializeToString())

    def best(word: str) -> float:
        return max([0.0] if not word else [loaded.scores[p] + best(word[len(p) :]) for p in loaded.scores if word.startswith(p)])

    for word in ("ab", "abab", "babab", "aabba", "abba"):
        names = {i: p for p, i in loaded.ids.items()}
        ids = loaded.encode([" " + word])[0]
        assert "".join(names[i] for i in ids) == "\u2581" + word
        assert sum(loaded.scores[names[i]] for i in ids) == pytest.approx(best("\u2581" + word))


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    draw = random.Random(3)
    texts = ["don't 'save' !'s 12ab3 é2", "", "A\u2014!b 'll y'9 _a_", "x <|endoftext|>y"] + [
        "".join(draw.choice("ab'st re.,!12 \n\u00e9Q") for _ in range(90)) for _ in range(300)
    ]
    token_files.write_token_files(documents(spark, list(enumerate(texts))), content, f"{scratch_dir}/tokens")
    ids = {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    tokenizer, start = Tokenizer.from_str(content), 0
    places = {r.doc_id: r for r in token_files.token_positions(spark, f"{scratch_dir}/tokens").collect()}
    for i, text in enumerate(texts):
        wanted = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        crc = zlib.crc32(b"".join(k.to_bytes(4, "little") for k in wanted))
        assert ids[i] == wanted
        assert (places[i].start, places[i].n_tokens, places[i].ids_crc32) == (start, len(wanted), crc)
        start += len(wanted)


def test_benchmark_items_are_found_whatever_case_and_punctuation(spark):
    draw = random.Random(5)
    items = [(k, prose(draw, 12 + 5 * k)) for k in range(8)]
    rows = [(k, prose(draw, 200)) for k in range(30)]
    rows += [(100 + k, f"{prose(draw, 50)} {item.upper().replace(' ', ', ')}. {prose(draw, 70)}") for k, item in items]
    rows += [(200, prose(draw, 30) + " " + _edited(draw, items[7][1] + " " + prose(draw, 20), 1)), (201, items[7][1][:60])]
    found = decontamination.contaminated_documents(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    exact = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found if r.similarity == 1}
    assert {(100 + k, k, 50, len(item.split())) for k, item in items} <= exact
    assert {r.doc_id for r in found} <= {100 + k for k, _ in items} | {200}


def test_a_text_shorter_than_the_item_it_leaks_is_found(spark):
    words = [f"{word}{k}" for k, word in enumerate(WORDS[:20])]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(1, " ".join(words[:-1])), (2, " ".join(words[1:])), (3, " ".join(words[:12]))]
    found = decontamination.contaminated_documents(documents(spark, rows), items).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.similarity) for r in found} == {(1, 0, 19, 15 / 16), (2, 0, 19, 15 / 16)}


def test_toxicity_finds_unseen_forms_of_known_words(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        insult = " grumpfel" + draw.choice(["", "s", "ig", "haft", "chen", "ei", "t"])
        rows.append((i, prose(draw, 60) + (insult + " " + prose(draw, 30) if toxic else "")))
        labels.append((i, int(toxic)))
    df, known = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score(df, toxicity.train(df, known)).collect()}
    unseen = [(i, toxic) for i, toxic in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(unseen) > 80 and all((scored[i] >= 0.5) == bool(toxic) for i, toxic in unseen)


def test_only_lines_of_different_documents_are_dropped(spark):
    draw = random.Random(7)
    passage = prose(draw, 55)
    rows = []
    for i in range(8):
        own = [prose(draw, 20) for _ in range(7)]
        page = f"Page {i} of 20 printed on day {i} for all our readers here"
        rows.append((i, "\n".join([*own[:3], passage, page, *own[3:]])))
    copy = "\n".join(prose(draw, 25) for _ in range(5))
    rows += [(20 + i, copy) for i in range(6)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert found[0] == rows[0][1], "the first document keeps its lines"
    for i, text in rows[1:8]:
        lines = text.split("\n")
        assert found[i] == "\n".join(lines[:3] + lines[5:])
    assert all(found[20 + i] == copy for i in range(6)), "copies of a whole document are left alone"


def test_a_line_of_many_copies_and_of_other_texts_is_dropped(spark):
    draw = random.Random(11)
    passage, shared = prose(draw, 55), [prose(draw, 30) for _ in range(4)]
    copied = "\n".join([prose(draw, 60), passage, prose(draw, 200)])
    rows = [(i, _edited(draw, prose(draw, 3), 1) + "\n" + copied) for i in range(12)]
    rows += [(20 + i, "\n".join([prose(draw, 40), passage, prose(draw, 40)])) for i in range(3)]
    rows += [(30 + i, "\n".join([*shared, prose(draw, 60)])) for i in range(2)]  # mostly alike, but no near-duplicates
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(found[i] == text for i, text in rows[:12]), "near-duplicates stay alike"
    assert all(passage not in found[20 + i] for i in range(3))
    assert found[30] == rows[15][1] and found[31] == rows[16][1].split("\n")[-1]


def test_templates_do_not_widen_until_they_take_any_line(spark):
    draw = random.Random(12)
    lines = [f"It was a {how} {what}." for how in ("cold", "long", "quiet", "bad") for what in ("day", "night", "walk", "song")]
    rows = [(i, f"{prose(draw, 30)}\n{line}") for i, line in enumerate(lines)]
    assert line_templates.recurring_lines(documents(spark, rows)).count() == 0


def _quality_by_hand(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_equal_a_plain_count(spark):
    draw = random.Random(8)
    texts = ["", "a b c d", "a b c d e a b c d e", "a a a a a a a", "x\nx\n \n\n x\nx"] + [
        " ".join(draw.choices(["a", "b", "c\n", "d|", "\u00e9#"], k=draw.randint(1, 60))) for _ in range(150)
    ]
    found = {r.doc_id: r for r in quality.judge_documents(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _quality_by_hand(text), text


def test_quality_removes_menus_before_judging(spark):
    draw = random.Random(9)
    menu = "Home | News | Shop | About\nAll rights reserved. Privacy policy\n"
    rows = [(1, menu + prose(draw, 100) + "."), (2, menu * 2 + "Contact | Jobs | Press\n" + prose(draw, 8)), (3, prose(draw, 40))]
    found = {r.doc_id: r for r in quality.judge_documents(documents(spark, rows)).collect()}
    assert [found[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert found[1].clean_text == rows[0][1].removeprefix(menu)


def test_personal_data_and_the_terms_that_reveal_it(spark):
    draw = random.Random(10)
    rows = [(i, prose(draw, 60)) for i in range(60)]
    rows += [(100 + i, f"{prose(draw, 20)} Wendelin +1 (555) 010-0123 {prose(draw, 20)} Wendelin") for i in range(4)]
    rows += [(200, "a.b@x.org_c@d.e.f 1.2.3.4.5 999.1.1.1 x 4111 1111-1111 1111 y 4111111111111112 +12345 x@y")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert found[100].clean_text.count("[TERM]") == 2 and "[PHONE]" in found[100].clean_text and "Wendelin" not in found[100].clean_text
    assert [(s.kind, s.start, s.end) for s in found[200].base_spans] == [
        ("email", 0, 9), ("email", 9, 17), ("ip", 18, 25), ("card", 40, 59),
    ]
    assert all(found[i].clean_text == text and not found[i].all_spans for i, text in rows[:60])


def test_main_text_of_unseen_pages():
    model = main_text.fit(labelled_pages())
    right = total = 0
    for page in labelled_pages(3, seed=50):
        if "class=" not in page and "<article" not in page and "<main" not in page:
            continue
        wanted = "\n".join(node.text for node in main_text.parse(page) if node.text and node.label)
        right += main_text.main_text(page, model) == wanted
        total += 1
    assert total > 15 and right >= 0.9 * total


def test_terms_far_from_an_entity_of_one_text_reveal_it(spark):
    draw = random.Random(13)
    rows = [(i, prose(draw, 200)) for i in range(60)]
    # A made-up letter, in copies: name and user name stand far from the number.
    letter = f"Dear Wu, {prose(draw, 100)} +1 (555) 010-0199 {prose(draw, 100)} wu77x"
    rows += [(100 + i, letter) for i in range(9)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    for i in range(9):
        text = found[100 + i].clean_text
        assert "Wu" not in text and "wu77x" not in text and "[PHONE]" in text
        assert found[100 + i].n_term == 2 and text.startswith("Dear [TERM]"), "other words stay"


def _plain_spans(text: str) -> list[tuple]:
    """Personal data by its form alone, kind by kind."""
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def luhn(number: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]


def test_personal_spans_equal_a_plain_search(spark):
    draw = random.Random(21)
    pieces = ["@", ".", "-", " ", "+", "a", "b.c", "1", "25", "4111 1111", "1111-1111", "(5", ")", "x@y.z", "1.2.3.4", "+1 (555) 010-01", "\n", "é"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(1500)]
    found = personal_data.find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: [tuple(s) for s in r.base_spans] for r in found} == {i: _plain_spans(text) for i, text in enumerate(texts)}


def test_rare_words_beside_personal_data_stay_in_any_corpus(spark):
    """Every text has words of its own; one has a made-up number, and a name that no other text has."""
    draw = random.Random(22)
    hidden = {}
    for size in (40, 1500):
        rows = [(i, f"{prose(draw, 12)} rare{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100 % 6]}{'x' * (i // 600)} {prose(draw, 5)}.") for i in range(size)]
        rows.append((9999, "Onlyhere " + rows[0][1] + " +1 (555) 010-0177 unheard words, says Gundolf."))
        found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
        hidden[size] = (found[9999].n_term, "Gundolf" in found[9999].clean_text)
    assert set(hidden.values()) == {(1, False)}


@pytest.mark.parametrize("start", [
    "<html><head><title>x</title><body>", "<html><head><meta charset=utf-8><title>x</title>", "<body><svg width='1'/>", "<body><button>",
])
def test_elements_without_an_end_tag_hide_no_text(start):
    nodes = main_text.parse(start + "<article><p>The whole story.</p></article>")
    assert [node.text for node in nodes if node.text] == ["The whole story."]


def test_messages_agree_with_enumeration():
    """Marginals from message passing equal those from summing over all labellings."""
    from itertools import product
    from math import exp, log

    nodes = [main_text.Node(p, [f], None, False) for p, f in ((-1, "a"), (0, "b"), (0, "c"), (1, "a"), (1, "c"))]
    model = main_text.TextModel({"a": 0.7, "b": -1.1, "c": 0.4}, (0.9, 0.3))
    weight = {True: [0.0] * 5, False: [0.0] * 5}
    for labels in product((True, False), repeat=5):
        score = sum(model.weights[n.features[0]] for n, y in zip(nodes, labels) if y)
        score += sum(model.together[0] if y and labels[n.parent] else model.together[1] if not y and not labels[n.parent] else 0
                     for n, y in list(zip(nodes, labels))[1:])
        for k, y in enumerate(labels):
            weight[y][k] += exp(score)
    assert main_text.beliefs(nodes, model)[0] == pytest.approx([log(a / b) for a, b in zip(weight[True], weight[False])])


def test_quotes_put_replies_after_what_they_answer(spark):
    rows = [  # made-up mail
        (1, 0, "user", "Where is the key? I lost it."),
        (1, 1, "user", "Another thing. The door squeaks."),
        (1, 2, "assistant", "Ann wrote:\n> Where is the\n> KEY?\nUnder the mat."),
        (1, 3, "user", "> > Where is the key?\n> Under the mat.\n\nThanks!"),
        (1, 4, "assistant", "> The door squeaks.\nOil it."),
        (2, 0, "user", "> Under the mat.\nFrom elsewhere."),
    ]
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.thread, r.depth, r.turn, r.reply_to) for r in found] == [
        (1, 0, 0, 0, None), (1, 0, 1, 2, 0), (1, 0, 2, 3, 2), (1, 1, 0, 1, None), (1, 1, 1, 4, 1), (2, 0, 0, 0, None),
    ]
    assert [r.text for r in found][1:3] == ["Under the mat.", "Thanks!"]


def test_reused_worker_drops_what_other_operators_keep(monkeypatch):
    from aquifer.llm import texts

    monkeypatch.setattr(texts, "_kept", {})
    built = []

    def build(key):
        built.append(key)
        return [key]

    remembered = texts.kept_in_worker(build)
    remembered("a")
    texts.make_room(build.__module__)
    remembered("a")
    assert built == ["a"]
    texts.make_room("another operator")
    remembered("a")
    assert built == ["a", "a"]


def _answered_by_hand(said: list[list[tuple[int, str]]], turn: int) -> int | None:
    """The turn that a message quotes most characters of, by comparing every sentence with every earlier message."""
    for level in sorted({level for level, _ in said[turn] if level}):
        found = {}
        for sentence in [text for at, text in said[turn] if at == level]:
            holders = [k for k, sentences in enumerate(said) if (0, sentence) in sentences]
            if holders and holders[0] < turn:
                found[holders[0]] = found.get(holders[0], 0) + len(sentence)
        if found:
            return max(found, key=lambda k: (found[k], k))
    return None


def test_replies_equal_a_comparison_of_all_sentences(spark):
    draw = random.Random(11)
    words = ["door", "key", "mat", "oil", "house", "garden"]  # made-up mail
    rows, expected = [], {}
    for conversation in range(40):
        said = []
        for turn in range(12):
            said.append([(draw.choice([0, 0, 1, 1, 2]), " ".join(draw.choices(words, k=draw.randint(1, 2)))) for _ in range(5)])
            said[turn].sort(key=lambda one: -one[0])
            text = "\n".join("> " * level + sentence.capitalize() + "." for level, sentence in said[turn])
            rows.append((conversation, turn, "user", text))
        expected |= {(conversation, turn): _answered_by_hand(said, turn) for turn in range(12)}
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in found} == expected
    assert len(set(expected.values())) > 5


def test_menus_with_one_entry_a_line_are_removed(spark):
    draw = random.Random(12)
    menu, text = "Home\nAbout us\nOur products\nContact\n", prose(draw, 60) + ".\nA short line\nand one more\n" + prose(draw, 30) + "."
    rows = [(1, menu + text), (2, text), (3, menu * 8 + prose(draw, 20) + "."), (4, text + "\n" + menu.strip())]
    found = {r.doc_id: r for r in quality.judge_documents(documents(spark, rows)).collect()}
    assert [found[k].clean_text for k in (1, 2, 4)] == [text] * 3
    assert [found[k].kept for k in (1, 2, 3, 4)] == [True, True, False, True]


def _best_window(words: list[str], item: list[str]) -> float:
    """Greatest weighted similarity of the item and any window of its length, by comparing all of them."""

    def runs(part: list[str]) -> Counter:
        return Counter(tuple(part[k : k + 5]) for k in range(len(part) - 4))

    own, width = runs(item), min(len(item), len(words))
    windows = (runs(words[k : k + width]) for k in range(len(words) - width + 1))
    return max((window & own).total() / (window | own).total() for window in windows)


@pytest.mark.parametrize("at_once", [7, 1 << 16])
def test_benchmark_search_equals_a_comparison_of_all_windows(at_once, monkeypatch):
    """Texts are searched in parts of any size."""
    draw = random.Random(13)
    items = [prose(draw, length) for length in (12, 20, 20, 35, 60)]
    texts = [
        " ".join([prose(draw, draw.randint(0, 40)), _edited(draw, draw.choice(items), draw.choice([0, 0, 1, 2])), prose(draw, draw.randint(5, 90)),
                  _edited(draw, draw.choice(items), 1)]).strip()
        for _ in range(60)
    ]
    monkeypatch.setattr(decontamination, "_RUNS_AT_ONCE", at_once)
    index = decontamination._index(pa.table({"item_id": range(len(items)), "text": items}))
    part = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    found = decontamination._search(part, SimpleNamespace(value=index)).to_pylist()
    best = {(d, i): _best_window(text.split(), item.split()) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == {k: s for k, s in best.items() if s >= 0.8}
    assert 40 < len(found) < len(best)
