"""Operators on texts against plain versions, on rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tokenizers
from pyspark.sql import functions as F

from logpulse.llm import chats, fingerprints, licenses, personal_data, similar_texts, toxicity


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, label string, spans long").repartition(4)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return {"ip": lambda: all(int(p) <= 255 for p in found.split(".")), "phone": lambda: 8 <= len(digits) <= 15}.get(kind, lambda: True)()


def test_personal_data_spans(spark):
    pick = random.Random(3)
    # Invented addresses and numbers.
    parts = ["a", "b.", "@", "x@y.z", "1", "25", "255", "256", ".", "-", " ", "+1", "(", "é", "😀", "\x01", "4539578763621486", "4539 5787-6362 1486", "12.3.4.5", "+49 30 123456"]
    texts = [None, "", "a" * 100_000, "1 " * 30_000, "x@y.z " * 500] + ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(1500)]
    for row in personal_data.span_report(table(spark, enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if confirmed(kind, m.group())]
        assert row.base_sha256 == sha(",".join(spans)), text[:200]


def test_redaction(spark):
    # Invented account and password.
    rows = [(1, "write to x@y.z or GB82WEST12345698765432"), (2, "password=abc123def456ghi789 é"), (3, None), (4, "GB82WEST12345698765433 stays")]
    result = {row.doc_id: row.text for row in personal_data.redact(table(spark, rows)).collect()}
    assert result == {1: "write to [EMAIL] or [IBAN]", 2: "password=[SECRET] é", 3: None, 4: "GB82WEST12345698765433 stays"}


def test_account_numbers_before_capitals_and_digits(spark):
    # Account numbers of public format examples, in sentences invented for the test.
    texts = ["DE89 3704 0044 0532 0130 00 Please pay", "DE89370400440532013000 BIC COBADEFF", "GB82WEST12345698765432 Thanks",
             "DE89370400440532013000 12 GB82 WEST 1234 5698 7654 32 A", "DE89370400440532013001 BIC"]
    result = {row.doc_id: row.text for row in personal_data.redact(table(spark, enumerate(texts))).collect()}
    assert result == {0: "[IBAN] Please pay", 1: "[IBAN] BIC COBADEFF", 2: "[IBAN] Thanks", 3: "[IBAN] 12 [IBAN] A", 4: texts[4]}


def test_long_secrets(spark):
    # Keys invented for the test.
    rows = [(1, "token=github_pat_" + "a1B2c3D" * 12 + " end"), (2, "api_key: " + "x9" * 50_000), (3, "token=" + "a1b2" * 10)]
    result = {row.doc_id: row.text for row in personal_data.redact(table(spark, rows)).collect()}
    assert result == {1: "token=[SECRET] end", 2: "api_key: [SECRET]", 3: "token=[SECRET]"}


def test_license_phrases(spark):
    pick = random.Random(4)
    words = "GNU general public License apache cc By mit x K İ é , . cc license".split()
    texts = [None, "", "word", "cc by " * 5000] + [" ".join(pick.choices(words, k=pick.randint(0, 25))) for _ in range(1000)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in licenses.license_report(table(spark, enumerate(texts))).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(lower))
        hits = [(i, label) for phrase, label in licenses.PHRASES for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in hits]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(found), len(hits), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))


def test_license_statement_with_a_missing_word(spark):
    text = "Permission is hereby granted, free of charge, to any person obtaining copy of this software"
    assert licenses.license_report(table(spark, [(1, text), (1, text)])).collect()[0].labels == "mit-text"


def test_license_words_must_stand_in_order(spark):
    grant, conditions = (" ".join(text.split()) for text, _ in licenses.NOTICES[:2])
    half = len(conditions) // 2
    texts = ["all rights and rights reserved", "All rights reserved.", conditions.replace("sublicense, ", "").replace("persons", "all persons"),
             conditions[half:] + " " + conditions[:half], " ".join(sorted(grant.split())), "GNU General Public License, version 2", f"x {grant} y {grant}",
             "licensed under the Apache License, Version 2.0"]
    found = {row.doc_id: row.labels for row in licenses.license_report(table(spark, enumerate(texts))).collect()}
    assert found == {0: "", 1: "all-rights-reserved", 2: "mit-text", 3: "", 4: "", 5: "gpl,gpl-2.0", 6: "mit-text", 7: "apache,apache-2.0"}


def test_chats_read_back(spark):
    pick = random.Random(5)
    # Invented turns; some hold the template's own control strings.
    parts = ["hello ", "</s>", "[INST]", "[\\INST]", "<\\\\s>", "[/ROLE]", "\n", "é", "word " * 30, "$1", "\\"]
    turns = defaultdict(list)
    for conversation in range(60):
        for turn in range(pick.randint(1, 30)):
            role = "system" if turn == 0 and conversation % 2 else pick.choice(["user", "assistant", "assistant", None, "tool\nx"])
            turns[conversation].append((turn, role, pick.choice([None, "", "".join(pick.choices(parts, k=6))])))
    rows = [(c, *turn, 0) for c, many in turns.items() for turn in many]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int")
    windows = chats.format_conversations(frame, window_tokens=400, history_tokens=60)
    assert windows.count() > 100 and windows.where("repeated > 1").count() > 10
    for row in chats.conversation_digests(frame).collect():
        said = turns[row.conv_id]
        loss = "".join(text or "" for _, role, text in said if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(said), len(loss), sha(loss))
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said))


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_windows_keep_their_budget_in_real_tokens(spark, vocabulary):
    pick = random.Random(8)
    # Invented turns of syllables, signs and other scripts.
    parts = ["erersch", "tion ", "qua", "zw ", "ü", "語", "🙂", "12", "\n", ", ", "the ", "Xv", " "]
    rows = [(c, turn, "system" if turn == 0 and c % 2 else ["user", "assistant"][turn % 2], "".join(pick.choices(parts, k=pick.choice([5, 50, 150, 400]) if turn else 50))) for c in range(20) for turn in range(25)]
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    windows = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select("formatted", F.size(chats.read_turns(F.col("formatted"))).alias("turns")).collect()
    assert max(len(library.encode(row.formatted, add_special_tokens=False).ids) for row in windows if row.turns > 1) <= chats.WINDOW_TOKENS
    assert sum(row.turns > 2 for row in windows) > 20


def test_known_numbers_of_tokens_fill_windows(spark):
    turns = spark.createDataFrame([(1, turn, "user", "word " * 50, 10) for turn in range(20)], "conv_id long, turn int, role string, text string, n long")
    assert chats.format_conversations(turns, 200, 0, tokens="n").count() < chats.format_conversations(turns, 200, 0).count() == 20


def test_every_answer_counts_once(spark):
    rows = [(1, turn, "assistant" if turn % 2 else "user", f"text {turn} " * 20) for turn in range(40)]
    windows = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 300, 100).orderBy("window").collect()
    loss = "".join(w.formatted[t.start : t.start + t.length] for w in windows for t in w.targets)
    assert len(windows) > 3 and loss == "".join(text for _, turn, _, text in rows if turn % 2)


def test_windows_keep_their_budget(spark):
    pick = random.Random(10)
    # Invented turns: a word counts as one token, a turn as four more.
    sizes = {0: [890, 1500], 1: [300, 1000, 200], 2: [1900, 100, 2100, 100]}
    sizes |= {c: [pick.choice([5, 60, 400, 900, 1500, 2500]) + pick.randint(0, 90) for _ in range(pick.randint(1, 25))] for c in range(3, 60)}
    system = {c: pick.choice([10, 300, 1200, 2000]) if c % 2 and c > 2 else 0 for c in sizes}
    rows = [(c, i, "user", "word " * (size - 4), size) for c, many in sizes.items() for i, size in enumerate(many, 1)]
    rows += [(c, 0, "system", "word " * (size - 4), size) for c, size in system.items() if size]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_tokens int")
    shown = defaultdict(list)
    for row in chats.turn_windows(frame, 2048, 256, "n_tokens").collect():
        shown[row.conv_id, row.window].append((row.at, row.role, row.fresh, row.text.count("word") + 4))
    for (c, _), turns in shown.items():
        said = [turn for turn in turns if turn[1] == "user"]
        assert said and (sum(turn[3] for turn in turns) <= 2048 or len(said) == 1 and said[0][3] > 2048 - system[c]), (c, turns)
    # A long answer stays with the question before it.
    assert [turn[3] for turn in sorted(shown[1, 0])] == [300, 1000] and (0, 2) not in shown


@pytest.mark.parametrize("blocks", [1, 7])
def test_fingerprints_of_edits(spark, blocks):
    pick = random.Random(6)
    texts = [None, "", "é", *("".join(pick.choices("abcdefg hij é", k=pick.randint(50, 3000))) for _ in range(80))]
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    try:
        found = {row.doc_id: row for row in fingerprints.compare_edits(table(spark, enumerate(texts))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(text[: len(text) - cut] + following[:cut]))
        if len(text) > 500:
            assert found[i].near_edited > 0.4 and found[i].near_next < 0.1


def test_chunks_survive_a_shift():
    text = "".join(random.Random(7).choices("abcdefgh ", k=5000))
    assert fingerprints.containment(fingerprints.chunk_lengths(text), fingerprints.chunk_lengths("new start " + text)) > 0.95


def all_components(rows, words_each, percent):
    """Components by comparing every two sets that share a shingle."""
    hashes, sets, parent, holders = similar_texts.shingle_hasher(words_each), {}, {}, defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, text in rows:
        sets[i], parent[i], shared = hashes(text or ""), i, Counter()
        for shingle in sets[i].tolist():
            shared.update(holders[shingle])
            holders[shingle].append(i)
        for j, many in shared.items():
            if 100 * many >= percent * (len(sets[i]) + len(sets[j]) - many):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("words_each", "percent"), [(4, 85), (5, 80)])
def test_similar_texts(spark, words_each, percent):
    pick, rows = random.Random(8), [(10_000, None), (10_001, ""), (10_002, " \t")]
    for size in [2, 3, 8, 12, 16, 25, 60, 200] * 3:
        words = [pick.choice("abcdefghijklmnop") * pick.randint(1, 3) for _ in range(size)]
        for _ in range(20):
            copy = list(words)
            for _ in range(pick.randint(0, max(1, size // 18))):
                at = pick.randrange(len(copy))
                copy[at : at + 1] = pick.choice([["new"], [copy[at], "more"], []]) or copy[at : at + 1]
            rows.append((len(rows), " ".join(copy)))
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_texts.link_similar(table(spark, rows), words_each, percent).collect()}
    assert found == all_components(rows, words_each, percent)


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(9)
    plain = ["river", "mountain", "letter", "window", "garden", "thing", "idea", "trading", "liquid", "riot"]
    rows = [(i, " ".join(pick.choices(plain, k=30) + (["idiot"] if i % 5 == 0 else []))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    # Disguised forms of the word, invented for the test, and odd rows without labels.
    rows += [(1000, "river 1d10t window"), (1001, "an idiooooot letter"), (1002, None), (1003, ""), (1004, "garden " * 20_000), (1005, "model 4a10 window")]
    for row in toxicity.score_documents(table(spark, rows), labels).collect():
        expected = row.doc_id in (1000, 1001) if row.doc_id >= 1000 else row.doc_id % 5 == 0
        assert (row.predicted == 1) == expected and 0 <= row.score <= 1, row


def test_toxicity_of_long_and_spaced_disguises(spark):
    pick = random.Random(11)
    plain = ["river", "mountain", "letter", "window", "garden", "thing", "a", "man", "you", "are", "astonishing", "street"]
    rows = [(i, " ".join(pick.choices(plain, k=30) + ([pick.choice(["idiot", "stupid", "moron"])] if i % 4 == 0 else []))) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    # Disguised insults and harmless texts like them, invented for the test.
    toxic = ["st" + "u" * 22 + "pid", "id1ot,r1ver,m0r0n,w1ndow,g4rden", "iidiott", "you are a s t u p i d man", "you are a $ t u p 1 d man", "m.o.r.o.n", "1d.iot"]
    clean = ["a r i v e r man", "r1ver,w1ndow,g4rden,m0untain", "letter street", "| a | 1 | 2 | 3 |", "a" * 50_000, "a1" * 30_000]
    odd = [(1000 + i, text) for i, text in enumerate(toxic + clean)]
    found = {row.doc_id: row.predicted for row in toxicity.score_documents(table(spark, rows + odd), labels).collect()}
    assert [text[:40] for i, text in odd if found[i] != (i < 1000 + len(toxic))] == []


def test_toxicity_without_labels(spark):
    rows = toxicity.score_documents(table(spark, [(1, "text")]), spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert [row.predicted for row in rows] == [0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (personal_data.span_report, personal_data.redact, licenses.license_report, fingerprints.compare_edits, similar_texts.link_similar):
        assert operator(none).count() == 0
