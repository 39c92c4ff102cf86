"""Reference SQL files, one relation each."""
