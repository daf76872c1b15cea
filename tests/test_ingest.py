"""Whole runs from areas to published tables, through made-up services."""

import json
import os
import re
import uuid

import pytest
from kerbside.sources.mvt import decode_tile


def counting_transport(calls, answer):
    """A made-up service that leaves a file for each request it gets."""

    class Transport:
        def get(self, url, key=None):
            open(os.path.join(calls, uuid.uuid4().hex), "w").close()
            return answer(url)

    return Transport()


def test_layer_without_features_is_found():
    name = b"\x0a\x05image"
    layer = name + b"\x78\x02\x28\x80\x20"
    found = {}
    assert list(decode_tile(b"\x1a" + bytes([len(layer)]) + layer, found=found)) == []
    assert found == {"image": {"features": 0, "extent": 4096}}
