"""Quality, language, secrets and sharding."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from hydroweek.llm.languages import learn_languages, predict_languages, run_language_id, sample_texts
from hydroweek.llm.quality_model import document_statistics, fit, run_quality_scores, score_quality
from hydroweek.llm.quality_rules import apply_rules, measure
from hydroweek.llm.secrets import find_secrets, redact, scan_secrets
from hydroweek.llm.sharding import Slot, assign, place, rebalance


def test_held_out_documents_are_judged_well(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = run_quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in judged) >= 0.95 * len(judged)
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = run_language_id(spark, folder).filter("held_out").join(languages.dropna(), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in named) >= 0.98 * len(named)


def test_odd_texts_get_a_score_and_a_language(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (None, "12 34", "en"), (4, "the and of", "en"),
                                  (4, "der und das", "de")], "doc_id long, text string, lang string")
    found = [(r.doc_id, r.lang_pred) for r in predict_languages(docs, learn_languages(docs)).collect()]
    assert sorted(found, key=repr) == [(1, "und"), (2, "und"), (4, "de"), (4, "en"), (None, "und")]
    assert {r.lang_pred for r in predict_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    measured = document_statistics(docs)
    nothing_learned = fit(measured.withColumn("quality", measured.doc_id * 0))
    assert [r.score for r in score_quality(measured, nothing_learned).collect()] == [0.5] * 5


def test_many_languages_share_a_bounded_sample(spark):
    """A hundred made-up languages, each with twelve words of its own."""
    pick = random.Random(4)
    words = {f"x{i:02}": ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for i in range(100)}
    rows = [(i, " ".join(pick.choices(words[lang], k=30)), lang) for i, lang in enumerate(list(words) * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8).cache()
    assert len(sample_texts(docs.filter("doc_id < 1000"), total=450)[1]) == 400
    model = learn_languages(docs.filter("doc_id < 1000"), total=450)
    found = predict_languages(docs.filter("doc_id >= 1000"), model, ["lang"]).collect()
    assert len(found) == 200 and sum(row.lang == row.lang_pred for row in found) >= 196


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {p for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts(spark):
    pick = random.Random(5)
    texts = ["", None, "é 🙂 # $\x0bx\n\n \n", "one\ntwo\none\none\n", "a b c d e a b c d e a b", "a " * 50]
    texts += [" ".join(pick.choices("abc", k=40)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, words int")
    found = apply_rules(measure(docs, [0.0, 1.0, -1.0, 0.5]), 0.0).collect()
    assert {row.doc_id: tuple(row[1:6]) for row in found} == {i: base_counts(t or "") for i, t in enumerate(texts)}
    assert [row.kept for row in found if row.doc_id < 2] == [False, False]
    assert measure(docs.limit(0), [0.0]).count() == 0


# Credentials in these texts are made up for the test.
@pytest.mark.parametrize(("text", "secrets"), [
    ("password: hunter22x", ["password: hunter22x"]),
    ("PassWord='abc'", []),
    ('x = "hunter-22Q"\nlog(1)\ndb_password = x', ["hunter-22Q"]),
    ('const a = "Zx9!"; const b = "qW3e7Tyu";\nauthToken: a + b,', ["Zx9!", "qW3e7Tyu"]),
    ("privateKey => '${FROM_ENV}'", []),
    ('colour = "blue-green-7"', []),
    ("é AKIA" + "A1" * 8 + " " + "0f" * 12, ["AKIA" + "A1" * 8, "0f" * 12]),
    ("", []),
    ('db_password: str = "S3cretValue99"', ["S3cretValue99"]),
    ('def f(user: str, db_pwd: Optional[dict[str, str]] = "S3cretValue99", mode:str="plain-text-1"):', ["S3cretValue99"]),
    ('pwd: "str | None" = "S3cretValue99"', ["S3cretValue99"]),
    ('private dbPwd?: string | undefined = "S3cretValue99";', ["S3cretValue99"]),
    ('const dbPwd: Array<string> = "S3cretValue99";', ["S3cretValue99"]),
    ('var dbPassword string = "S3cretValue99"', ["S3cretValue99"]),
    ('var (\n\tdbPwd string = "S3cretValue99"\n)\nvar adminPwd auth.Text = "0therValue99"', ["S3cretValue99", "0therValue99"]),
    ('let db_pwd: &str = "S3cretValue99";\nconst PWD: &\'static str = "0therValue99";', ["S3cretValue99", "0therValue99"]),
    ('colour: str = "blue-green-7"\ndb_pwd: str = "S3cretValue99"\nother_pwd: str', ["S3cretValue99"]),
    ('var colour string = "blue-green-7"\nvar dbPwd string = "S3cretValue99"', ["S3cretValue99"]),
    ('part: str = "hunter-22Q"\ndb_pwd: str = part', ["hunter-22Q"]),
    ('db_pwd: text_type = "S3cretValue99"', ["text_type", "S3cretValue99"]),
    # No types: variables named like one, labels before an assignment, a value that ends in =.
    ('const string = "hunter-22Q"; db_pwd = string', ["hunter-22Q"]),
    ('String part = "hunter-22Q"; String dbPwd = part;', ["hunter-22Q"]),
    ('const Part = "hunter-22Q"; const dbPwd = Part;', ["hunter-22Q"]),
    ('else: Part = "hunter-22Q"\nif x: part = "hunter-33Q"\ndb_pwd = Part + part', ["hunter-22Q", "hunter-33Q"]),
    ('note: Pwd = "S3cretValue99"', ["S3cretValue99"]),
    ('"db_pwd: QWxhZGRpbjpv="', ["QWxhZGRpbjpv"]),
])
def test_secrets(text, secrets):
    found = find_secrets(text)
    assert [text[a:b] for _, a, b in found] == secrets
    assert not any(secret in redact(text, found) for secret in secrets)


@pytest.mark.parametrize("piece", ['key = key + "abc"\n', "x map[", 'secret = secret + "é9x"\n', "x: x[A", "password = 'Hunter-22'\n",
                                   "b = a + 'x1'\na = a + b\n"])
def test_time_to_find_secrets_follows_the_length_of_a_text(piece):
    def seconds(size):
        began = time.process_time()
        find_secrets(piece * (size // len(piece)))
        return time.process_time() - began

    seconds(10_000)
    assert seconds(400_000) < 12 * max(seconds(100_000), 0.01)


def test_well_known_forms_of_secrets():
    """The patterns of the three forms, told by reading each text from every place on."""
    pick = random.Random(8)
    parts = ["password", "Token", "api_key", "apikey", "secret", '"', "'", ":", "=", " ", "  ", "abc", "x/+9", "AKIA", "A1B2C3D4E5F6G7H8",
             "0123456789abcdef", "deadbeef", "é", "\n", "Z"]
    for _ in range(500):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        want, at = [], {"assign": 0, "access": 0, "hex": 0}
        for i in range(len(text)):
            name = re.match("(?i:password|passwd|secret|token|api_?key)", text[i:])
            rest = re.match("""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text[i + name.end():]) if name else None
            access, digits = re.match("AKIA[A-Z0-9]+", text[i:]), re.match("[0-9a-f]+", text[i:])
            for kind, size, fits in (("assign", name.end() + rest.end() if rest else 0, rest and len(rest[1]) >= 6),
                                     ("access", access.end() if access else 0, access and access.end() >= 20),
                                     ("hex", digits.end() if digits else 0, digits and digits.end() >= 24)):
                if size and i >= at[kind]:
                    at[kind] = i + size
                    want += [(kind, i, i + size)] if fits else []
        assert [span for span in find_secrets(text) if span[0] != "literal"] == want


def test_scan_keeps_all_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "token = abcdef1", "y")], "doc_id long, text string, secrets string")
    assert sorted((len(r.secrets), r.redacted) for r in scan_secrets(docs).collect()) == [(0, ""), (1, "[secret]")]
    assert scan_secrets(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark, tmp_path):
    pick = random.Random(6)
    rows = [(i, "x" * pick.randint(0, 500)) for i in range(600)] + [(None, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, shard int")
    placed = place(docs, rebalance(docs, f"{tmp_path}/map", 4)).collect()
    assert len(placed) == len(rows)
    for shard in range(4):
        own = [row for row in placed if row.shard == shard]
        assert sorted(row.position for row in own) == list(range(len(own)))
        assert abs(sum(row.size for row in own) - sum(row.size for row in placed) / 4) < 510
    # One more shard: only the slots that it takes over may move into it.
    before = {row.virtual_slot: row.shard for row in placed}
    after = {row.virtual_slot: row.shard for row in place(docs, rebalance(docs, f"{tmp_path}/map", 5)).collect()}
    moved = [slot for slot in before if before[slot] != after[slot]]
    assert len(moved) < len(before) / 3
    assert (tmp_path / "map" / "version=1").exists()
    assert place(docs.limit(0), rebalance(docs.limit(0), f"{tmp_path}/none", 3)).count() == 0


def test_slots_without_bytes_to_balance():
    assert assign([], 3) == []
    assert [slot.shard for slot in assign([Slot(4, 10, 1)], 2, {4: 1})] == [1]
