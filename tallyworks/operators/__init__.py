"""DataFrame operators.

The top-level modules are building blocks that stay parallel under heavy key skew. Each
subpackage applies them to one kind of data.
"""
