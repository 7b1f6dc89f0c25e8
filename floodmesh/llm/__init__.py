"""Preparation of text corpora for training language models: deduplication,
filtering, decontamination, sharding and tokenization as Spark jobs.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (others are
ignored unless stated) and treats a null text as an empty one unless it says
otherwise. ``floodmesh.llm.queries`` runs each of them over the ``documents``,
``benchmark`` or ``pages`` table of a folder.
"""
