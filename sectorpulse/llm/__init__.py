"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface;
:mod:`sectorpulse.llm.queries` applies them to a folder of tables.
"""
