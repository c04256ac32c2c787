from tonewatch.cli import main
from tonewatch.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
