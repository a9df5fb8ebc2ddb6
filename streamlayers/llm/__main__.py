from streamlayers.cli import main
from streamlayers.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
