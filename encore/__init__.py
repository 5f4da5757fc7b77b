"""encore: a Spark warehouse for music-streaming activity logs and a song catalog.

Raw event-log lines and song files are loaded into typed staging tables, a
song-play fact table with user, song, artist and time dimensions is built from
them, and listening questions and reports are answered with DataFrame plans.
"""

__version__ = "0.1.0"
