import hashlib
import os
import random

from hypothesis import given
from hypothesis import strategies as st

from tripflow.llm.chat_format import CONTROL, conversation_digests, escape, format_turns, unescape
from tripflow.llm.url_rules import apply_rules

PARTS = st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "s>", "INST]", "x"]), max_size=8).map("".join)


@given(PARTS)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL)


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 2, "tool", "[\\INST] é"), (2, 0, None, None), (1, 3, "assistant", "bye"),
            (3, None, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {r.conv_id: r for r in conversation_digests(format_turns(chats, ranks), ranks).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n</s>[INST] ok\ntool\n[\\INST] é\nassistant\nbye\n")
    assert found[1].loss_sha256 == digest("</s>[INST] okbye") and found[1].loss_chars == 16 and found[1].n_turns == 4
    assert found[2].turns_sha256 == digest("\n\n") and found[3].turns_sha256 == digest("user\nb\nuser\na\nuser\na\n")
    assert conversation_digests(format_turns(chats.limit(0), ranks), ranks).count() == 0


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/y", "allow"), ("a.com", "/x/y/z", "block"), (None, "/", "block")]
    urls = ["http://a.com/x", "https://B.a.com/x/y?q", "http://b.a.com/x/y/z/1", "ftp://xa.com/x", "http://a.com", "a.com/x", None, "", "http://c.org/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    found = apply_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        0: ("a.com/x", "block"), 1: ("b.a.com/x/y", "allow"), 2: ("b.a.com/x/y", "allow"), 3: ("com/", "allow"),
        **dict.fromkeys(range(4, 9), (None, "allow")),
    }


def test_sweep_equals_a_look_at_every_rule(spark):
    rng = random.Random(12)
    host = lambda: ".".join(rng.choice(["a", "b", "ab", "com"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("xy/") for _ in range(rng.randrange(5)))
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in {(host(), path()) for _ in range(150)}]
    pages = [(at, host(), path()) for at in range(1500)]

    def decided(name, start):
        fitting = [(len(domain + begin), len(domain), domain + begin, verdict) for domain, begin, verdict in rules
                   if ("." + name).endswith("." + domain) and start.startswith(begin)]
        return max(fitting)[2:] if fitting else (None, "block")

    urls = spark.createDataFrame([(at, f"http://{name}{start}") for at, name, start in pages], "page_id long, url string")
    found = apply_rules(urls, spark.createDataFrame(rules, "host string, path string, verdict string"), otherwise="block").collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {at: decided(name, start) for at, name, start in pages}
    assert apply_rules(urls.limit(0), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
