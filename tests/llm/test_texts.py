"""Token shards, chat windows, personal data, repetition, quality and licences on small rows made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np

from gemline.llm import chat, licenses, pii, quality_model, repetition, token_shards
from tests.llm.conftest import ODD, prose, table


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 100, 4097):
        assert sorted(token_shards.slots(np.arange(n), n, key=9)) == list(range(n))
    assert list(token_shards.slots(np.arange(50), 50, 1)) != list(token_shards.slots(np.arange(50), 50, 2))


def test_shards_hold_every_text(spark, odd, none, scratch):
    path = os.path.join(scratch, "shards")
    length, shard_rows = 64, 100
    places = token_shards.write_shards(odd, path, length=length, shard_rows=shard_rows, key=5).collect()
    assert sorted(p.slot for p in places) == list(range(len(places)))
    files = {int(re.search(r"shard=(\d+)", f)[1]): f for f in glob.glob(f"{path}/shard=*/part-*")}
    raw = {k: open(f, "rb").read() for k, f in files.items()}
    by_slot = {p.slot: np.frombuffer(raw[p.shard], "<u2", length, p.byte_start)[:p.n_tokens]
               if p.byte_start % 2 == 0 else np.frombuffer(raw[p.shard][p.byte_start:p.byte_start + 2 * length], "<u2")[:p.n_tokens]
               for p in places}
    ids = np.concatenate([by_slot[s] for s in token_shards.slots(np.arange(len(places)), len(places), 5)])
    ranks = token_shards.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS))
    codec, end = token_shards.tokenizer(ranks), len(ranks)
    texts = [codec.decode(t[:-1].tolist()) for t in np.split(ids, np.flatnonzero(ids == end) + 1) if len(t)]
    assert sorted(texts) == sorted(t for _, t, *_ in ODD if t)
    assert sum(len(r) for r in raw.values()) == len(places) * (2 * length + 1)
    assert token_shards.write_shards(none, os.path.join(scratch, "none")).count() == 0


def test_control_strings_come_back():
    draw = random.Random(1)
    parts = ["<", "|", "\\", "[", "INST]", "/", "s>", "SYS>>", "a", "\n", "turn|>"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        safe = chat.escaped(text)
        assert chat.unescaped(safe) == text
        assert not any(mark in safe for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_windows_keep_every_turn_once(spark):
    """Made-up conversations, one of them with control strings and one with turns above the budget."""
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, k, "assistant" if k % 2 == 0 else "user", prose(k, 12)) for k in range(1, 30)]
    rows += [(2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"), (3, None, None, None),
             (4, 0, "assistant", prose(7, 400)), (4, 1, "assistant", "again"), (4, 1, "assistant", "again"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=200, history=80)
    first = [w for w in windows.collect() if w.conv_id == 1]
    assert len(first) > 3
    for w in first:
        assert w.tokens <= 200 and chat.turns_of(w.text)[0] == ("system", "be brief")
    assert all(w.repeated > 1 for w in first[1:])
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(turns.where("false"))).count() == 0


def test_long_turns_keep_their_context(spark):
    """Made-up conversations: a turn above the budget, and a question longer than the history."""
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 2, "assistant", prose(1, 400)), (1, 3, "user", "thanks"),
            (2, 0, "system", "be brief"), (2, 1, "user", prose(2, 20)), (2, 2, "assistant", prose(3, 20)),
            (2, 3, "user", prose(4, 35)), (2, 4, "assistant", prose(5, 20))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=250, history=40).collect()
    assert all(chat.turns_of(w.text)[0] == ("system", "be brief") for w in windows)
    assert any(w.tokens > 250 for w in windows if w.conv_id == 1)
    answers = [(w, k) for w in windows if w.conv_id == 2 for k, (role, _) in enumerate(chat.turns_of(w.text)) if role == "assistant" and k >= w.repeated]
    assert len(answers) == 2 and max(w.window for w, _ in answers) > 0
    assert all(chat.turns_of(w.text)[k - 1][0] == "user" and w.tokens <= 250 for w, k in answers)


def luhn_by_hand(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn_by_hand(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_matches_plain_patterns(spark, odd, none):
    draw = random.Random(3)
    for _ in range(6000):
        letters = draw.choice(["0129.+@a -()", "a@.b-+", "01 -", "0125.", "+12 ().-"])
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
        assert [s for s in pii.find(text) if s[1] < 4] == plain_spans(text)
    # invented identifiers
    spans = {(pii.KINDS[k], "see https://a.example/b, account no. 12345678 or Token: \"ab12cd3456\""[a:b])
             for a, k, b in pii.find("see https://a.example/b, account no. 12345678 or Token: \"ab12cd3456\"")}
    assert spans == {("url", "https://a.example/b"), ("account", "12345678"), ("secret", "ab12cd3456")}
    got = pii.find_personal_data(odd).collect()
    assert len(got) == len(ODD) and all(r.spans == "" and r.n_email == 0 for r in got)
    assert pii.find_personal_data(none).count() == 0


def test_values_after_cues_are_whole():
    """Invented keys and passwords, and sample bank accounts."""
    hexed = "0123456789ab" * 11
    cases = [("token = \"{}\"", "secret", hexed), ("Token: {}.", "secret", hexed), ("account {},", "account", hexed),
             ("token = \"{}\"", "secret", "ghp_a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"), ("secret {}", "secret", "eyJh1.eyJz2_dW3-IiO4/+x=="),
             ("\"api_key\": \"{}\"", "secret", "sk-a,b;c(d)1234"), ("secret my_password: {}", "secret", "hunter1234!"),
             ("IBAN {} BIC", "account", "DE89 3704 0044 0532 0130 00"), ("iban: {} BANK", "account", "GB29 NWBK 6016 1331 9268 19"),
             ("account no. {} and", "account", "ES91 2100 0418 4502 0005 1332")]
    for around, kind, value in cases:
        text = around.format(value)
        assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.find(text) if k > 4] == [(kind, value)]
    for text in ("IBAN DE88 3704 0044 0532 0130 00", "token_count=12345678", "the secret ingredient: 4 eggs", "secret https://a.example/1234"):
        assert not [s for s in pii.find(text) if s[1] > 4]


def slow_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside))


def test_repetition_matches_brute_force(spark, odd, none):
    draw = random.Random(7)
    for _ in range(2000):
        text = "".join(draw.choice("ab \n#é") for _ in range(draw.randint(0, 120)))
        assert repetition.measure(text.encode())[:5] == slow_measures(text)
    clean = table(spark, [(100, prose(1, 300)), (101, (prose(2, 15) + "\n") * 8 + prose(3, 90))])
    got = {r.doc_id: r for r in repetition.check_repetition(odd.union(clean)).collect()}
    assert got[100].kept and got[6].kept and not got[101].kept
    assert got[7].base_failed and got[1].base_failed and got[3].n_words == 0
    assert repetition.check_repetition(none).count() == 0


def test_quality_is_learned_without_labels(spark, odd, none):
    junk = [lambda w: " ".join(x + "%%%" for x in w), lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " ".join([w[0]] * len(w))]
    rows = [(i, prose(i, 60 + i % 50)) for i in range(240)]
    rows += [(1000 + i, junk[i % 3](prose(i, 60 + i % 50).split(" "))) for i in range(60)]
    got = quality_model.score_quality(table(spark, rows)).collect()
    right = sum(r.kept == (r.doc_id < 1000) for r in got)
    assert len(got) == 300 and right >= 290 and all(0 <= r.score <= 1 for r in got)
    assert quality_model.score_quality(odd).count() == len(ODD)
    assert quality_model.score_quality(none).count() == 0


def test_whole_words_and_unspaced_texts_count():
    """A long word that differs only after its 64th letter, and made-up text without spaces."""
    buckets = quality_model._Buckets()
    plain, late = (quality_model.features(w, buckets) for w in (b"aB" * 200, b"aB" * 190 + b"0-" * 10))
    assert plain.argmax() != late.argmax()
    text = "数据处理系统可以读取所有文件并且写出结果。" * 20
    names = quality_model.LABELLERS
    cast = {name: quality_model.votes(text.encode()) // 3 ** k % 3 for k, name in enumerate(names)}
    assert quality_model.BAD not in cast.values() and cast["length"] == quality_model.GOOD


def test_quality_agrees_with_labels(spark):
    """Labels are never read in training, so all labelled documents are held out."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    both = quality_model.score_quality(docs).join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    bad = [r.kept for r in both if r.quality == 0]
    good = [r.kept for r in both if r.quality == 1]
    assert len(bad) > 5 and sum(bad) <= 0.1 * len(bad)
    assert len(good) > 20 and sum(good) >= 0.9 * len(good)


def test_licences_follow_their_rules(spark, odd, none):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that\n"
           "the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the\n"
           "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of\n"
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    names = ("\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote\n"
             "products derived from this software without specific prior written permission.\n")
    rows = [(1, "Some text\nReleased under the MIT License.\nmore"), (2, bsd), (3, bsd + names), (4, "A strange licence applies."),
            (5, "# Licensed under the Apache License, Version 2.0.\n\nAll rights reserved.")]
    got = {r.doc_id: (r.licences, r.n_unknown) for r in licenses.find_licences(table(spark, rows)).collect()}
    assert got[1] == (["MIT"], 0) and got[4] == ([], 1)
    assert got[2][0] == ["BSD-2-Clause"] and got[3][0] == ["BSD-3-Clause"]
    assert got[5] == (["Apache-2.0", "all-rights-reserved"], 0)
    assert all(r.licences == [] and r.n_unknown == 0 for r in licenses.find_licences(odd).collect())
    assert licenses.find_licences(none).count() == 0


def test_long_runs_in_licence_texts(spark):
    runs = [" ", "#", "\n# ", "# ", "1.", "//", "-- ", "\r\n", " \n", ". "]
    rows = [(i, "Licence " + run * 50_000 + "\n" + "Released under the MIT License.") for i, run in enumerate(runs)]
    assert all(r.licences == ["MIT"] for r in licenses.find_licences(table(spark, rows)).collect())


GRANT = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following "
         "conditions\n * are met:\n *\n * 1. Redistributions of source code must retain the above copyright\n *    notice, this list of "
         "conditions and the following disclaimer.\n * 2. Redistributions in binary form must reproduce the above copyright\n *    notice, "
         "this list of conditions and the following disclaimer in the\n *    documentation and/or other materials provided with the distribution.\n")
NOTICES = {
    "BSD-3-Clause": ["/*\n * Copyright (c) 2020, Example Inc.\n * All rights reserved.\n *\n * " + GRANT
                     + " * 3. Neither the name of Example Inc. nor the names of its contributors may\n *    be used to endorse or promote "
                     "products derived from this software\n *    without specific prior written permission.\n */\nint main() {}"],
    "BSD-2-Clause": ["/*\n * " + GRANT + " */", "SPDX-License-Identifier: BSD-2-Clause"],
    "LGPL-2.1-or-later": ["This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
                          "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
                          "any later version.\n\nSee the GNU\nLesser General Public License for more details."],
    "AGPL-3.0-only": ["// SPDX-License-Identifier: AGPL-3.0-only", "Licensed under the GNU Affero General Public License v3"],
    "GPL-2.0-only": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                     "version 2 as published by the Free Software Foundation."],
    "GPL-3.0-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                         "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
            "the above\ncopyright notice and this permission notice appear in all copies."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Apache-2.0": ['# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the '
                   "License.\n# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required by "
                   "applicable law or agreed to in writing, software\n# distributed under the License is distributed on an \"AS IS\" BASIS,\n# WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."],
}


def test_each_notice_gives_one_licence(spark):
    rows = [(name, k, text) for name, texts in NOTICES.items() for k, text in enumerate(texts)]
    docs = table(spark, [(i, f"Intro text\n\n{r[2]}\n\nMore prose follows here.") for i, r in enumerate(rows)])
    got = {r.doc_id: r.licences for r in licenses.find_licences(docs).collect()}
    assert {rows[i][:2]: found for i, found in got.items()} == {r[:2]: [r[0]] for r in rows}
    unclear = ["We asked whether it is licensed under the MIT License or not", "Neither the name nor the permission matters."]
    assert all(r.licences == [] and r.n_unknown for r in licenses.find_licences(table(spark, list(enumerate(unclear)))).collect())


def test_rules_match_a_plain_reading(spark):
    """Random sequences of identifiers against a loop over the rules."""
    draw = random.Random(12)
    ids = ["reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "mit-grant", "mit-notice", "apache2", "apache2-copy", "MIT"]
    rows = [(k, [draw.choice(ids) for _ in range(draw.randint(0, 12))]) for k in range(150)]
    rows += [(200 + k, ids[a:b]) for k, (a, b) in enumerate((a, b) for a in range(9) for b in range(a, 11))]

    def slow(left):
        left, found = list(left), []
        for name, rule in licenses.RULES:
            at = 0
            while at + len(rule) <= len(left):
                if tuple(left[at:at + len(rule)]) == rule:
                    left[at:at + len(rule)] = ["|"]
                    found += [name] if name not in found else []
                at += 1
        return found

    df = spark.createDataFrame(rows, "k long, ids array<string>")
    got = {r.k: r.found for r in df.select("k", licenses.match_rules(df.ids).alias("found")).collect()}
    assert got == {k: slow(i) for k, i in rows}
