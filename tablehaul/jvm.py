"""Py4J helpers for reading Scala objects returned by Spark's parser and catalog."""

from py4j.java_gateway import JavaObject


def items(collection: JavaObject) -> list:
    """Convert a Scala Seq, Map or Option to a Python list of its elements."""
    indexed_seq = collection.iterator().toIndexedSeq()
    return [indexed_seq.apply(i) for i in range(indexed_seq.size())]


def get_class_name(node: JavaObject) -> str:
    return node.getClass().getSimpleName()
