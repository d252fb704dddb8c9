from shopweave.cli import main
from shopweave.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
