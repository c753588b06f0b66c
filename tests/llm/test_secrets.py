"""Secret scanning of source code and configuration. All credentials are made up for these tests."""

import random
import re
import time

import pytest

from coldchain.llm.secrets import KINDS, mask, secret_spans

VALUE = "Zx81-qpLm-77Wd"


@pytest.mark.parametrize("text", [
    'db_pwd: str = "{}"', 'const pwd: string = "{}";', 'var pwd string = "{}"', 'String dbPwd = "{}";',
    'db.pwd = os.getenv("X", "{}")', 'set_pwd("{}")', '("db_pwd", "{}")', 'user, pwd = "somebody", "{}"',
    'connect(user, pwd="{}", port=1)', '--db-pwd={}', 'pwd => "{}"', "config['pwd'] = '{}'", "a = '{}'\nb = a\npwd = b",
    "x" * 300 + "_pwd = {}", "pwd: Optional[str] = '{}'", "db_pwd: {}",
])
def test_literals_reach_sensitive_names(text):
    text = text.replace("{}", VALUE)
    assert [(kind, text[a:b]) for kind, a, b in secret_spans(text)] == [("literal", VALUE)]


@pytest.mark.parametrize("text", [
    "", "note: Zx81-qpLm-77Wd", "pwd = os.getenv('DATABASE_LOGIN')", "pwd == 'Zx81-qpLm-77Wd'", "pwd_length: 1234567",
    "pwd = ", "pwd: str", "print('Zx81-qpLm-77Wd')", "the key: a word", "pwd = read(", "pwd, = ", "pwd = $", "pwd = x +",
])
def test_harmless_texts_have_no_secrets(text):
    assert secret_spans(text) == []


def test_patterns_match_brute_force():
    rng = random.Random(2)
    parts = ["password", "api_key", "Token", '"', "'", " ", "=", ":", "AKIA", "ABCDEF0123456789", "deadbeef01", "xy", "\n", ";", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        expected = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = secret_spans(text)
        assert [s for s in spans if s[0] != "literal"] == sorted(expected, key=lambda s: (s[1], KINDS.index(s[0])))
        mask(text)
        for _, start, end in (s for s in spans if s[0] == "literal"):
            assert not any(a <= start and end <= b for _, a, b in expected)


@pytest.mark.parametrize("unit", ['pwd{} = "Zx81-qpLm-7{}"\n', "a=", "a:", "a, ", "a", " ", '"', "a(", "pwd=f(", "password=abcdef1 ", "a: b", "="])
def test_time_grows_with_the_text(unit):
    def seconds(size):
        text = "".join(unit.replace("{}", str(i)) for i in range(size // len(unit)))
        start = time.process_time()
        secret_spans(text)
        return time.process_time() - start

    assert seconds(800_000) < 10 * seconds(200_000) + 0.5
