"""End-to-end jobs that read inputs and write results: collect, analyse and maintain."""
