import random

from thermolake.llm.radix_tree import RadixTree, common_length


def keys_below(node, begin=b""):
    """Every key with its number, read off the tree."""
    begin += node.path
    if node.item is not None:
        yield begin, node.item
    for byte in range(256):
        below = node.child(byte)
        if below is not None:
            yield from keys_below(below, begin + bytes([byte]))


def test_common_length():
    assert common_length(b"", b"abc") == 0
    assert common_length(b"abcd", b"abxd") == 2
    assert common_length(b"ab", b"abc") == common_length(b"abc", b"ab") == 2
    assert common_length(b"x" * 99 + b"a", b"x" * 99 + b"b") == 99


def test_every_key_is_found_again():
    rng = random.Random(2)
    for most in (2, 17, 60, 256):
        keys = {bytes(rng.randrange(most) for _ in range(rng.randrange(6))) for _ in range(3000)}
        keys |= {b"\x01" * 40, b"\x01" * 30 + b"\x00"}
        order = rng.sample(sorted(keys), len(keys))
        tree = RadixTree()
        numbers = {key: tree.add(key) for key in order}
        assert dict(keys_below(tree.root)) == numbers
