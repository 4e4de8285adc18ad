"""Message round trips: every field, null and character survives encode and decode."""

from __future__ import annotations

import pytest

from topicflow.plans import messages
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_post_roundtrip_is_lossless(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(messages.message_roundtrip(spark, root), duck(root), messages.MESSAGE_ROUNDTRIP_SQL)
