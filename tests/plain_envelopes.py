"""Trade envelopes read and written one value at a time, to compare the library with."""

import struct


def _long(buf, at):
    bits = shift = 0
    while True:
        byte = buf[at]
        bits, at, shift = bits | (byte & 0x7F) << shift, at + 1, shift + 7
        if byte < 0x80:
            break
    if shift > 70 or bits >> 64:
        raise ValueError("number beyond 64 bits")
    return (bits >> 1) ^ -(bits & 1), at


def _text(buf, at):
    size, at = _long(buf, at)
    if size < 0 or at + size > len(buf):
        raise ValueError("text beyond the end")
    return buf[at:at + size].decode(), at + size


def _array(buf, at, read):
    items = []
    while True:
        count, at = _long(buf, at)
        if count == 0:
            return items, at
        if count < 0:
            _, at = _long(buf, at)
        for _ in range(abs(count)):
            item, at = read(buf, at)
            items.append(item)


def _branch(buf, at, readers):
    if buf[at] not in (0, 2):
        raise ValueError("no such branch")
    return readers[buf[at] // 2](buf, at + 1)


def _null(buf, at):
    return None, at


def _trade(buf, at):
    c, at = _branch(buf, at, [lambda b, a: _array(b, a, lambda x, y: _branch(x, y, [_null, _text])), _null])
    p, at = struct.unpack_from("<d", buf, at)[0], at + 8
    s, at = _text(buf, at)
    t, at = _long(buf, at)
    v, at = struct.unpack_from("<d", buf, at)[0], at + 8
    return {"c": c, "p": p, "s": s, "t": t, "v": v}, at


def decode(datum):
    """The envelope, or None where the bytes are not exactly one."""
    if datum is None:
        return None
    try:
        data, at = _array(datum, 0, _trade)
        kind, at = _text(datum, at)
    except (ValueError, IndexError, struct.error):
        return None
    return {"data": data, "type": kind} if at == len(datum) else None


def _number(n):
    bits, out = (n << 1) ^ (n >> 63), b""
    while bits > 0x7F:
        out, bits = out + bytes([bits & 0x7F | 0x80]), bits >> 7
    return out + bytes([bits])


def _string(text):
    return _number(len(text.encode())) + text.encode()


def _block(items):
    return (_number(len(items)) + b"".join(items) if items else b"") + b"\0"


def encode(envelope):
    trades = []
    for trade in envelope["data"]:
        c = trade["c"]
        listed = b"\x02" if c is None else b"\0" + _block([b"\0" if x is None else b"\x02" + _string(x) for x in c])
        trades.append(listed + struct.pack("<d", trade["p"]) + _string(trade["s"]) + _number(trade["t"]) + struct.pack("<d", trade["v"]))
    return _block(trades) + _string(envelope["type"])
