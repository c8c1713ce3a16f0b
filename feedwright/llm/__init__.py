"""Operators that prepare text for training language models: filter, deduplicate, redact, mix, tokenize, shard.

Operators that add columns overwrite any existing column with the same name and preserve all others.
"""

from feedwright.session import register_modules_by_value

register_modules_by_value(__name__)
