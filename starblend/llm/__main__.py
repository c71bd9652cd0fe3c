"""Run the corpus operators with `python -m starblend.llm` or `spark-submit`."""

from starblend.llm.cli import main

if __name__ == "__main__":
    main()
