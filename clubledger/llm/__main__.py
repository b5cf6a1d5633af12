"""Command-line entry point for the corpus jobs: ``python -m clubledger.llm JOB``."""

OPTION_HELP = {
    "similarity": "least Jaccard similarity at which two documents are linked",
    "tokenizer_dir": "folder with the tokenizer files, by default the one that TOKENIZER_DIR names",
}
