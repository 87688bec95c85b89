from reelsync.llm.cli import main

main()
