"""Corpus operators on small made-up documents, odd ones included, against
brute-force versions and exact round trips."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from salesloom.llm import (
    exact_dedup, language, line_frequency, line_runs, mixing, pieces, rule_ensemble, sentence_spans, simhash, surrogates,
)
from salesloom.llm.components import connected_components

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, h string, row int, name string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = "amber birch cloud delta ember frost grove haven inlet jolly knoll lemon maple noble ocean".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


ODD_TEXTS = [
    None, "", " \n\t ", "word", "Ünï code ▁ text 中文 🙂", prose(1, 80), prose(1, 80), prose(1, 80).replace(" ", "  "),
    prose(2, 300), prose(2, 300) + " end", prose(3, 6000), "a\nb\n\na\nb", "12 34 !!", prose(4, 60) + "\n" + prose(5, 60),
    prose(6, 30) + "\n" + prose(5, 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 2], (None, "a", "b")[i % 3], "x", 1, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in enumerate(ODD_TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    got = by_id(exact_dedup.exact_duplicates(docs, block_chars=7))
    for text, members in groups.items():
        for _, i in members:
            row = got.pop(i)
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(members)[1], len(members), min(members)[1] == i)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not got


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [50_000, 2])
def test_near_duplicates(docs, tree_size):
    prints = [plain_fingerprint(t) for t in ODD_TEXTS]
    component = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs, tree_size=tree_size))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_tree_finds_all_links():
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(20)]
    points = [pick.choice(centres) ^ sum(1 << pick.randrange(64) for _ in range(3)) & (1 << 64) - 1 for _ in range(300)]
    tree = simhash.BKTree(4)
    for p in points:
        tree.add(p)
    root = list(range(300))
    changed = True
    while changed:
        new = [min(root[j] for j, b in enumerate(points) if (a ^ b).bit_count() <= 4) for a in points]
        changed, root = new != root, new
    assert [tree.root(i) for i in range(300)] == root


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 1) for i in range(2, 41)} | {(60, 50)}


def test_mix(spark, docs):
    got = by_id(mixing.mix_sources(docs))
    size = {i: len((t or "").split()) for i, t in enumerate(ODD_TEXTS)}
    assert {i: r["size"] for i, r in got.items()} == size
    assert all(r["taken"] in (0, size[i], 2 * size[i]) for i, r in got.items())
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") < 1500, "b").alias("source"))
    rows = mixing.mix_sources(many).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # a weighs 5 and is full at twice its 3,000 words; b, weight 2, and the rest, weight 1, share what is left
    assert sum(target.values()) == pytest.approx(1.5 * 9000) and target["a"] == 6000
    assert target["b"] == pytest.approx(5000) and target[None] == pytest.approx(2500)
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)


def test_pieces_equal_the_library_and_map_back(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, row in by_id(pieces.encode_documents(docs, MODEL)).items():
        text = ODD_TEXTS[i] or ""
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == (library.decode(row["ids"]) if row["ids"] else "")
        spans = list(zip(row["begins"], row["ends"]))
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()


def test_character_map_normalises_like_the_library():
    rule = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = pieces.model_format.ModelProto.FromString(rule.serialized_model_proto()).normalizer_spec
    coder = pieces.PieceCodec.__new__(pieces.PieceCodec)
    coder.map, coder.squeeze, coder.prefix = pieces.CharacterMap(spec.precompiled_charsmap), False, False
    for text in ["ﬁne Ｆｕｌｌ ①②", "café ㌀", "plain", "tab\there"]:
        out, begins, ends = coder.normalise(text)
        assert out.replace("▁", " ").strip() == rule.normalize(text).replace("▁", " ").strip()
        assert len(out.encode()) == len(begins) == len(ends)
    out, begins, ends = coder.normalise("ﬁ")
    assert (out, begins.tolist(), ends.tolist()) == ("fi", [0, 0], [3, 3])


def test_language(spark):
    # Two made-up languages that share letters but not words.
    north, south = ["kal", "tur", "vik", "sno"], ["lami", "rosa", "venu", "tiko"]
    text = lambda words, seed: " ".join(random.Random(seed).choices(words, k=40))
    rows = [(i, text((north, south)[i % 2], i), ("no", "so")[i % 2]) for i in range(20)]
    odd = [(97, text(south, 1) * 3, "no"), (98, None, "no"), (99, "kal", None)]
    taught = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    samples = language.labelled_samples(taught, F.lit(True), fit_rows=5, fit_chars=250)
    assert [lang for lang, _ in samples] == ["no", "so"]
    # Five whole texts each, and none of the long one.
    assert all(len(sample.split()) == 200 and not set(sample.split()) - set(words) for (_, sample), words in zip(samples, (north, south)))
    asked = spark.createDataFrame([(1, text(north, 77)), (2, text(south, 78)), (3, None), (4, "12 !!")], "doc_id long, text string")
    got = by_id(language.identify_languages(asked, samples))
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["no", "so", "und", "und"]
    assert got[1]["score"] > 0.3 and got[3]["score"] == 0


def test_phrases_are_longest_matches():
    text = "".join(random.Random(1).choices("abc", k=60))
    automaton = language.suffix_automaton(text)
    for seed in range(20):
        query, at, phrases = "".join(random.Random(seed).choices("abcd", k=40)), 0, 0
        while at < len(query):
            end = at + 1
            while end < len(query) and query[at:end + 1] in text:
                end += 1
            at, phrases = end, phrases + 1
        assert language.count_phrases(query, automaton) == phrases


def test_quality_rules(docs, spark):
    for i, row in by_id(line_frequency.quality_rules(docs)).items():
        text = ODD_TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and row["text"] == text
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    menu = " ".join(f"menu{i}" for i in range(60))
    own = lambda i, n: " ".join(f"{chr(97 + i // 10)}{chr(97 + i % 10)}x{k}" for k in range(n))
    rows = [(i, f"{menu}\n\n{own(i, 30 if i < 25 else 90)}\n{i}", "host") for i in range(50)]
    got = by_id(line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    # The menu and the page numbers go, the blank line stays.
    assert {r["n_frequent_words"] for r in got.values()} == {61}
    assert all(r["text"] == "\n" + own(i, 30 if i < 25 else 90) for i, r in got.items())
    assert all(r["kept"] == (i >= 25) for i, r in got.items())


def test_surrogates(spark):
    # Invented people and numbers.
    texts = [
        "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, call +1 (555) 555-0100.",
        "Mrs Anna Holt met Mr Holt. Later Mrs. Holt left 10.1.2.3 with 4111 1111 1111 1111.",
        "order 4111111111111112, version 1.2.3, token = \"abcdef0123456789abcd\"", None, "nothing here", "Г-н: Господин Иванов",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(surrogates.replace_personal_data(df, key="k"))
    mails = re.findall(r"\S+@[\w.]+\w", got[0]["text"])
    assert mails[0].lower() == mails[1] and mails[0] != mails[1] and "lee" not in mails[1]
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4}\.$", got[0]["text"]) and "555-0100" not in got[0]["text"]
    first, last, his, again = re.search(r"Mrs (\w+) (\w+) met Mr (\w+)\. Later Mrs\. (\w+) left", got[1]["text"]).groups()
    assert last == again and last.endswith("na") and his.endswith("son") and first != last and "Holt" not in got[1]["text"]
    card = re.search(r"with (\d{4} \d{4} \d{4} \d{4})", got[1]["text"])[1].replace(" ", "")
    assert card[0] == "4" and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1])) % 10 == 0
    assert "4111111111111112, version 1.2.3" in got[2]["text"] and "abcdef0123456789abcd" not in got[2]["text"]
    assert got[3]["text"] is None and got[4]["text"] == "nothing here" and re.search(r"Господин [А-Я][а-я]+ков$", got[5]["text"])


def test_numbers_of_every_form_are_replaced(spark):
    # Invented numbers; the cards are test numbers that no bank issues.
    phones = [
        "+33 1 23 45 67 89", "06 12 34 56 78", "06.12.34.56.78", "+49 30 1234567", "030/1234567", "+49 (0)30 1234567",
        "+34 612 345 678", "612 345 678", "91 234 56 78", "+44 20 7946 0958", "020 7946 0958", "5555550100", "1-555-555-0100",
    ]
    cards = ["3782 822463 10005", "2223 0031 2200 3222", "2223003122003222", "4111-1111-1111-1111", "41 11 11 11 11 11 11 11", "3056 930902 5904"]
    others = ["01.02.2024 12:30", "2024-01-02 03:04:05", "0.12345678", "3.612345678", "0 1 2 3 4 5 6 7 8 9", "4111 1111 1111 1112",
              "978-3-16-148410-0", "1700000000000"]
    texts = [f"see {n}, ok" for n in phones + cards + others]
    texts += ["card 4111 1111 1111 1111 123 end", "no 12 4111 1111 1111 1111 end", "token 1234567890123456 end", "call 06 12 34 56 78 24 h"]
    got = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key="k"))
    form = lambda text: re.sub(r"\d", "9", text)
    assert all(form(got[i]["text"]) == form(t) for i, t in enumerate(texts))
    changed = len(phones + cards)
    assert [t for i, t in enumerate(texts[:changed]) if got[i]["text"] == t or got[i]["n_replaced"] != 1] == []
    assert [got[i]["text"] for i in range(changed, changed + len(others))] == texts[changed:changed + len(others)]
    card, after, secret, phone = (got[i]["text"] for i in range(changed + len(others), len(texts)))
    assert card.endswith(" 123 end") and after.startswith("no 12 ") and "1111 1111" not in card + after
    assert "1234567890123456" not in secret and phone.startswith("call 0") and phone.endswith(" 24 h") and "12 34 56" not in phone


def test_whole_names_and_later_mentions_are_replaced(spark):
    # Invented mentions of people.
    texts = [
        "El Señor Gabriel García Márquez vino. Márquez habló.", "Herr Jean-Luc Picard kam. Picard ging, Jean-Luc auch.",
        "Mrs Anna Holt came. Holt said that Anna's holt is HOLT-proof.", "Frau Dr. Eva von der Leyden und Mr J. R. O'Brien; O'Brien left.",
        "Monsieur de Villon, d'Artagnan", "Holt stays here, no title. Call 555-555-0100.",
    ]
    got = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key="k"))
    out = [got[i]["text"] for i in range(len(texts))]
    last, later = re.fullmatch(r"El Señor \w+ \w+ (\w+) vino\. (\w+) habló\.", out[0]).groups()
    assert last == later and not re.search("Gabriel|García|Márquez", out[0])
    a, b, c, d, e, f = re.fullmatch(r"Herr (\w+)-(\w+) (\w+) kam\. (\w+) ging, (\w+)-(\w+) auch\.", out[1]).groups()
    assert (a, b, c) == (e, f, d) and not {a, b, c} & {"Jean", "Luc", "Picard"}
    anna, holt = re.match(r"Mrs (\w+) (\w+) came", out[2]).groups()
    assert out[2] == f"Mrs {anna} {holt} came. {holt} said that {anna}'s holt is {holt}-proof." and got[2]["n_replaced"] == 4
    eva, brien = re.fullmatch(r"Frau Dr\. (\w+ von der \w+) und Mr \w\. \w\. O'(\w+); O'\2 left\.", out[3]).groups()
    assert "Eva" not in eva and "Leyden" not in eva and brien != "Brien"
    assert re.fullmatch(r"Monsieur de \w+, d'Artagnan", out[4]) and "Villon" not in out[4]
    assert out[5].startswith("Holt stays here, no title. Call ")


def test_names_without_title_are_learned(spark):
    # Invented people, accounts and addresses; the account number is a published example.
    texts = [
        "Anna Holt wrote this. Contact Anna Holt, or Holt alone.", "Mrs Anna Holt", "Dr. Anna Holt", "Holt Street, Anna May",
        "Mr Παπαδόπουλος", "pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now",
        "from 2001:db8:85a3::8a2e:370:7334 and fe80::1, not at 12:30:45 or std::vector", "Anna Holt wrote this. Contact Anna Holt, or Holt alone.",
    ]
    got = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key="k"))
    out = [got[i]["text"] for i in range(len(texts))]
    anna, holt = re.fullmatch(r"Mrs (\w+) (\w+)", out[1]).groups()
    assert out[0] == out[8] == f"{anna} {holt} wrote this. Contact {anna} {holt}, or {holt} alone." and got[0]["n_replaced"] == 5
    assert re.fullmatch(r"Dr\. \w+ley \w+ley", out[2]) and out[3] == texts[3] and re.fullmatch(r"Mr [Α-Ω][α-ω]+ος", out[4])
    account = re.fullmatch(r"pay (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d) now", out[5])[1].replace(" ", "")
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1 and account != "DE89370400440532013000" and out[6] == texts[6]
    assert re.fullmatch(r"from 2001(:\w+){7} and 2001(:\w+){7}, not at 12:30:45 or std::vector", out[7]) and "370:7334" not in out[7]


def test_surrogates_stay_distinct(spark):
    # More names than two syllables can tell apart, so many have to draw again.
    names = spark.range(600).select(F.lit("name").alias("kind"), F.lit("male").alias("gender"),
                                    F.concat(F.lit("n"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("canon"))
    rows = surrogates.distinct_surrogates(names, "k").collect()
    assert len({r["surrogate"] for r in rows}) == len(rows) == 600


def test_repeated_passages(docs, spark):
    got = by_id(sentence_spans.remove_repeated_spans(docs))
    assert got[5]["text"] == ODD_TEXTS[5] and got[6]["n_removed"] == got[6]["n_sentences"] and got[3]["text"] == "word"
    unique = lambda tag, n: " ".join(f"{tag}{i}" + ("." if i % 10 == 9 else "") for i in range(n))
    shared = unique("same", 60)
    rows = [(1, f"{unique('a', 40)} {shared} {unique('b', 40)}"), (2, f"{unique('c', 40)}\n{shared}\n{unique('d', 40)}")]
    got = by_id(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["text"] == rows[0][1]
    assert "same" not in got[2]["text"] and got[2]["text"].split() == f"{unique('c', 40)} {unique('d', 40)}".split()


def test_passages_inside_long_sentences_are_found(spark):
    # Each passage of 51 words stands in the middle of a long sentence, twice.
    pick = random.Random(5)
    text = lambda first, n: " ".join(first + "".join(pick.choices("abcdefghij", k=7)) for _ in range(n))
    rows = []
    for i in range(300):
        passage = text("s", 51)
        rows += [(i + 1000 * copy, f"{text('o', 30)} {passage} {text('o', 30)}.") for copy in range(2)]
    got = by_id(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(got[i]["text"] == t for i, t in rows if i < 1000)
    left = [[w[0] for w in got[i + 1000]["text"].split()] for i in range(300)]
    assert all(words.count("o") == 60 and words.count("s") < 30 for words in left)


def test_copied_lines(docs):
    got = by_id(line_runs.remove_copied_lines(docs, min_chars=3))
    assert got[11]["text"] == "a\nb\n\na\nb"
    assert got[13]["text"] == ODD_TEXTS[13] and got[14]["text"] == prose(6, 30)
    assert got[6]["text"] == "" and got[5]["text"] == ODD_TEXTS[5] and got[0]["text"] == ""


def test_copied_runs_need_their_length(spark):
    lines = lambda *ids: "\n".join(f"line {i}" for i in ids)
    rows = [(1, lines(1, 2, 3, 4, 5)), (2, lines(9, 2, 3, 4, 8)), (3, lines(5, 7, 1)), (4, lines(3, 4) + "\n\n" + lines(5, 6))]
    got = by_id(line_runs.remove_copied_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=18))
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == [rows[0][1], lines(9, 8), rows[2][1], "\n" + lines(6)]


def test_copies_from_two_places_are_no_copied_run(spark):
    a, b = "a" * 40, "b" * 40
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{a}"), (3, f"{a}\n{b}\n{a}"), (4, f"x\n{a}\n \n{b}\n{a}")]
    got = by_id(line_runs.remove_copied_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=100))
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == [t for _, t in rows[:3]] + ["x\n "]


@pytest.mark.parametrize("min_chars", [1, 7, 16])
def test_copied_runs_equal_brute_force(spark, min_chars):
    pick = random.Random(min_chars)
    texts = ["\n".join(pick.choices(["a", "bb", " ccc ", "dddd", "e e", ""], k=pick.randrange(30))) for _ in range(40)]
    full = [[(i, x.strip()) for i, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    seen, want = set(), {}
    for d, (text, lines) in enumerate(zip(texts, full)):
        words, gone = [x for _, x in lines], set()
        # Runs are added by their start, so a run that begins at i finds those that begin before.
        for i in range(len(words)):
            runs = [tuple(words[i:j]) for j in range(i + 1, len(words) + 1)]
            for run in runs:
                if run in seen and sum(map(len, run)) >= min_chars:
                    gone.update(n for n, _ in lines[i:i + len(run)])
            seen.update(runs)
        want[d] = (len(gone), "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = by_id(line_runs.remove_copied_lines(df, min_chars=min_chars))
    assert {i: (r["n_removed"], r["text"]) for i, r in got.items()} == want


def test_rule_ensemble(spark):
    good = [(i, prose(i, 100 + i), 1) for i in range(60)]
    bad = [(100 + i, " ".join(f"{w}$$$" for w in prose(i, 80).split()), 0) for i in range(40)]
    df = spark.createDataFrame(good + bad + [(999, None, None)], "doc_id long, text string, label int")
    stats = rule_ensemble.document_statistics(df).join(df.select("doc_id", "label"), "doc_id")
    model = rule_ensemble.fit_rules(stats, trees=5)
    scores = {r["doc_id"]: r["s"] for r in stats.select("doc_id", model.score().alias("s")).collect()}
    assert min(scores[i] for i, _, _ in good) > 0.7 > max(scores[i] for i, _, _ in bad) and 0 <= scores[999] <= 1
    assert rule_ensemble.fit_rules(stats.limit(0)) == rule_ensemble.RuleEnsemble(0.0, ())
    assert rule_ensemble.fit_rules(stats.where("label = 1")).weights == ()


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (
        exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), mixing.mix_sources(none),
        pieces.encode_documents(none, MODEL), language.identify_languages(none, ()), line_frequency.quality_rules(none),
        surrogates.replace_personal_data(none, "k"), sentence_spans.remove_repeated_spans(none),
        line_runs.remove_copied_lines(none), rule_ensemble.document_statistics(none),
    ):
        assert result.count() == 0


def test_pipeline_fills_in_languages(spark, docs):
    found = by_id(corpus_pipeline.identify_language(spark, docs, ""))
    assert set(found) == {i for i, t in enumerate(ODD_TEXTS) if re.search("[a-z]", t or "")}
    assert {r["lang"] for r in found.values()} == {"en"}


def test_pipeline_stages(spark, docs):
    left = docs.union(docs.limit(1))
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        assert stage(spark, left.limit(0), "").count() == 0, name
        left = stage(spark, left, "").checkpoint()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.columns == columns
    ids = {r["doc_id"] for r in left.collect()}
    assert ids and not ids & {0, 1, 2, 5, 6, 12}
