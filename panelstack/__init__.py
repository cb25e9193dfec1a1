"""Spark-native data engine for a catalogue of serialised comics.

Landed API pages become keyed raw tables, raw tables become typed staged
tables, and staged tables feed the catalogue queries, the reporting table,
new-release digests, quality checks and request-log reports. Every step is a
DataFrame function; the streaming forms run the same functions per
micro-batch.
"""

from panelstack.session import configure, work_root

__all__ = ["configure", "work_root"]
