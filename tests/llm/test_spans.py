"""License notices, credentials and personal data.  All keys, names and addresses are made up for the tests."""

import random
import re

from sparkab.llm import licenses, pii, secrets


def test_license_notices(spark):
    mit = licenses.NOTICES["MIT permission"]
    text = f"Intro of the license. Licensed under  the\nApache licence, Version 2.0. x {mit.replace('restriction', 'limits')} end Released under the MIT License."
    rows = [(1, text), (2, None), (3, ""), (4, "the version of the license under which the work is " * 50), (1, text),
            (5, "Released under the MIT License. " * 3)]
    got = {r.doc_id: r.notices for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [n.split(":")[0] for n in got[1]] == ["Apache-2.0", "MIT permission", "MIT"]
    _, start, end, share = got[1][0].split(":")
    assert text[int(start):int(end)] == "Licensed under  the\nApache licence, Version 2.0" and share == "0.86"
    assert got[2] == got[3] == got[4] == [] and len(got[5]) == 3


def test_variants_of_a_license_are_told_apart(spark):
    cases = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0 in full",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0 in full",
        "This work is licensed under a Creative Commons Attribution 3.0 International License": None,
        "It is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "It is licensed under the GNU General Public License, version 3.0": "GPL-3.0",
        "It is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "It is licensed under the GNU Lesser General Public License version 3": "LGPL-3.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        licenses.NOTICES["GPL-2.0-or-later"].replace("version 2", "version 3"): "GPL-3.0-or-later",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: [n.split(":")[0] for n in r.notices] for r in licenses.scan(rows).collect()}
    assert got == {i: [name] if name else [] for i, name in enumerate(cases.values())}


def test_assigned_literals():
    text = '''region = "north-east-1"
part = 'q8Zr4LmX'
db_password_file = "/etc/app/credentials.txt"
clientPassphrase = part + "7Yw2Kd9T"
{"private_key": "hV3nB7cQ1zLk", "max_tokens": 4096}
mail_pwd: ${MAIL_PWD}
if pwd == "q8Zr4LmX7Yw2":
'''
    found = {text[s:e] for s, _, e in secrets.assigned_secrets(text, 0.6)}
    assert found == {"q8Zr4LmX", "7Yw2Kd9T", "hV3nB7cQ1zLk"}


def test_typed_assignments_and_passphrases():
    text = '''password: str = "x8Kd93jfQ2Lm"
const apiSecret: string = "Wq7Lp2Zx9Tb4";
val dbPassword: String? = "Nc5Vr8Ks1Hy6"
static TOKEN: &'static str = "Gf3Jd7Mw0Pe2";
auth_token: Optional[str] | None = "Ub6Xa4Ro9Ci1"
passphrase = "correct horse battery staple"
sort_key = "last name and then first name"
{"secret": "Ty5Ql8Ez3Sn7", "title" = "some words"}
'''
    found = {text[s:e] for s, _, e in secrets.assigned_secrets(text, 0.6)}
    assert found == {"x8Kd93jfQ2Lm", "Wq7Lp2Zx9Tb4", "Nc5Vr8Ks1Hy6", "Gf3Jd7Mw0Pe2", "Ub6Xa4Ro9Ci1", "correct horse battery staple", "Ty5Ql8Ez3Sn7"}


def test_sums_that_double_with_each_line():
    # Invented credentials.
    text = "a = 'abcdefgh'\n" + "a = a + a\n" * 5000 + "secret = a + 'x8Kd93jfQ2Lm'\n" + "".join(f"token = a + 'Vb{i}Kd93jfQ2Lm'\n" for i in range(2000))
    found = {text[s:e] for s, _, e in secrets.assigned_secrets(text, 0.6)}
    assert found == {"abcdefgh", "x8Kd93jfQ2Lm", *(f"Vb{i}Kd93jfQ2Lm" for i in range(2000))}


def test_fixed_formats(spark):
    hexadecimal = "0123456789abcdef01234567"
    text = f"é Api_Key='abcdef' token: abc AKIA{'Z9' * 8} {hexadecimal} x{hexadecimal[:23]}"
    rows = [(1, text), (2, None), (3, ""), (None, "ſecret=abcdefg")]
    got = {r.doc_id: r for r in secrets.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].base == "assign:2:17,access:30:50,hex:51:75" and got[1].spans == got[1].base
    assert (got[2].base, got[3].spans, got[None].base) == ("", "", "")


def test_identifiers(spark):
    text = "ü a@b.c.d_x@y.zz 1.2.3.4.5.6.7.256, 4111 1111 1111 1111 +49 (30) 123-4567. +1 2 4111111111111112 a@b"
    rows = [(1, text), (2, None), (3, ""), (4, "a." * 30000), (1, text)]
    got = {r.doc_id: r for r in pii.find(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", pii.joined(pii.F.col("base")).alias("base")).collect()}
    assert got[1].base == "email:2:9,email:9:16,ip:17:24,card:36:55,phone:56:73"
    assert got[2].base == got[3].base == got[4].base == ""


def test_telling_words_are_hidden_where_the_identifier_is(spark):
    rng = random.Random(2)
    filler = lambda: " ".join("".join(rng.choices("aeiourst", k=4)) for _ in range(8))
    rows = [(i, f"{filler()}\nMarabella, {filler()} m.jones@example.com") for i in range(6)]
    rows += [(i, f"{filler()} office {filler()}" + (" info@example.com" if i % 2 else "")) for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert len(texts) == len(rows)
    for i, before in rows:
        if i < 6:
            assert texts[i] == before.replace("Marabella", "").replace("m.jones@example.com", "[EMAIL]")
        else:
            assert texts[i] == re.sub("info@example.com", "[EMAIL]", before)
    assert pii.sanitise(docs.limit(0)).count() == 0


def test_telling_words_are_hidden_in_texts_without_the_identifier(spark):
    rows = [(i, f"Marabella m.jones@example.com line{i}") for i in range(6)] + [(6, "Call Marabella, line6"), (6, "Call Marabella, line6")]
    rows += [(i, f"nothing to hide {i}") for i in range(10, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted((r.doc_id, r.text) for r in pii.sanitise(docs).collect())
    assert texts == [*((i, f"[TERM] [EMAIL] line{i}") for i in range(6)), *[(6, "Call [TERM], line6")] * 2, *rows[8:]]
