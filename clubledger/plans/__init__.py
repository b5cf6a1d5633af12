"""Multi-table builds: importing exports, writing warehouse layers, publishing reports and resuming interrupted runs."""
