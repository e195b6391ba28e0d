"""Tests for secret scanning: patterns are matched directly, encoded keys must be structurally valid.

All passwords, keys and tokens in this module are synthetic test data, not real credentials.
"""

import base64
import hashlib
import json
import random
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbstone.llm.key_formats import detect_private_key
from kerbstone.llm.queries import secret_findings
from kerbstone.llm.secret_scan import PATTERNS, find_secrets, redact_spans, scan_secrets
from tests.llm.corpus import collect_by_id, documents

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + size + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_jwt(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERNS
    ]


ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
CIPHER = encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "rsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(65)) for _ in range(8))
    ),
    "dsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(20)) for _ in range(5))
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_private_key": encode_der(0x30, CIPHER, encode_der(4, random_bytes(64))),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_key_in_every_encoding_unless_truncated(kind):
    base64_key = base64.b64encode(KEYS[kind]).decode()
    encodings = [
        base64_key,
        base64.urlsafe_b64encode(KEYS[kind]).decode().rstrip("="),
        *(
            sep.join(textwrap.wrap(base64_key, 64))
            for sep in ("\n", "\r\n    ", "\\n", " ")
        ),
        KEYS[kind].hex(),
        KEYS[kind].hex(":").upper(),
    ]
    for encoded in encodings:
        assert find_validated_secrets(
            f"-----BEGIN KEY-----\\n{encoded}\nand more words"
        ) == [(kind, encoded)]
        assert find_validated_secrets(f"key {encoded[:-12]}.") == []


def test_reports_encoded_pem_only_if_it_contains_private_key():
    def encode_pem(body):
        pem = (
            b"-----BEGIN KEY-----\n" + base64.encodebytes(body) + b"-----END KEY-----\n"
        )
        return base64.b64encode(pem).decode()

    secret = encode_pem(KEYS["rsa_private_key"])
    non_secret = encode_pem(random_bytes(200))
    assert find_validated_secrets(f"key: {secret}\ncertificate: {non_secret}") == [
        ("rsa_private_key", secret)
    ]


def test_ignores_public_keys_and_malformed_der():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
    wrong_inner_length = KEYS["dsa_private_key"].replace(b"\x02\x14", b"\x02\x15", 1)
    for data in (public_key, wrong_inner_length, b"\x30" + random_bytes(300)):
        assert (
            find_validated_secrets(f"{base64.b64encode(data).decode()} {data.hex()}")
            == []
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=3))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    detected = detect_private_key(key[:offset] + replacement + key[offset + 1 :])
    assert detected is None or detected[0] in KEYS


def test_scans_many_candidates_in_bounded_time():
    for candidate in (
        "30:",
        "30" * 12 + "\n",
        "MA" + "-" * 22 + "\n",
        "M" + "A" * 23 + "\n",
    ):
        assert find_validated_secrets(candidate * 10_000) == []


def test_jwt_requires_valid_header_and_matching_signature_length():
    for valid_jwt in (
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"alg": "RS256"}, 256),
    ):
        assert find_validated_secrets(f"Bearer {valid_jwt}.") == [
            ("signed_token", valid_jwt)
        ]
    for header, size in [
        ({"alg": "HS512"}, 32),
        ({"alg": "none"}, 32),
        ({"name": "x"}, 32),
    ]:
        assert find_validated_secrets(make_jwt(header, size)) == []


def test_patterns_use_code_point_offsets_and_short_values_suppress_overlapping_matches():
    text = f'\U0001f3c1 API_Key": "{"ab" * 12}" token=token=abcdef AKIA{"X" * 16} AKIA{"X" * 15}'
    assert find_secrets(text) == [
        ("assign", 13, 37),
        ("hex", 13, 37),
        ("assign", 45, 57),
        ("access", 58, 78),
    ]
    assert find_secrets("secret: token :abcdefgh ſecret=abcdefgh") == []


def test_scans_and_redacts_full_documents(spark):
    filler = "word " * 50_000
    key = KEYS["ec_private_key"]
    texts = [
        None,
        "",
        f"{filler}passwd={key.hex()} end",
        f"{key.hex(':')} x token:123456",
    ]
    docs = documents(spark, *texts)
    scanned = scan_secrets(docs).withColumn(
        "safe", redact_spans(F.col("text"), F.col("secrets"))
    )
    assert collect_by_id(scanned.selectExpr("doc_id", "secrets.kind"), "kind") == {
        0: [],
        1: [],
        2: ["assign", "hex", "ec_private_key"],
        3: ["ec_private_key", "assign"],
    }
    assert collect_by_id(scanned, "safe") == {
        0: None,
        1: "",
        2: f"{filler}passwd=[SECRET] end",
        3: "[SECRET] x token:[SECRET]",
    }


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    text = f'\U0001f3c1 API_Key": "{"ab" * 12}" token=short secret=AKIA{"X" * 16}'
    documents(spark, text, None).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:37,hex:13:37,assign:51:78,access:58:78"
    assert sorted(map(tuple, secret_findings(spark, str(tmp_path)).collect())) == [
        (0, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
